SELECT threshold::INT AS threshold, count(row_id) AS matched_rows, count(products) AS checked_rows,
    count(*) FILTER (list_contains(products, product_id)) AS agreeing_rows,
    agreeing_rows / nullif(checked_rows, 0) AS agreement
FROM generate_series(70, 100, 5) AS thresholds (threshold)
LEFT JOIN fuzzy_match_product ON score >= threshold
LEFT JOIN social_posts USING (row_id)
LEFT JOIN (SELECT image_id, list(product_id) AS products FROM image_matches
    WHERE product_id IS NOT NULL GROUP BY image_id) USING (image_id)
GROUP BY threshold
