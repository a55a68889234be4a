SELECT row_id, product_name, (row_number() OVER (ORDER BY row_id) - 1)::VARCHAR AS product_id
FROM shop_listings
