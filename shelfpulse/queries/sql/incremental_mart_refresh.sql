SELECT * FROM product_mart
