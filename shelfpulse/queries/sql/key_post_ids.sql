SELECT product_key, row_number() OVER (PARTITION BY product_key ORDER BY row_id) AS position,
    post_id
FROM extract_product_signals
