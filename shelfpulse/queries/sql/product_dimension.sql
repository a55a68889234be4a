SELECT product_id, product_name, brand, model, category, currency
FROM product_offers
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_id) = 1
