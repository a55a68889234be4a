SELECT product_key, post_id, product_id AS catalog_id, product_name AS catalog_name
FROM (
    SELECT product_key, post_id, product_id
    FROM extract_product_signals
    JOIN (SELECT post_id, last(product_id ORDER BY row_id) AS product_id FROM post_matches
        GROUP BY post_id) USING (post_id)
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY row_id) = 1
)
JOIN product_dimension USING (product_id)
WHERE product_id != ''
