SELECT platform, count(*) AS post_rows, count(score) AS topic_rows,
    count(score) FILTER (pictured) AS image_rows,
    count(product_id) FILTER (pictured IS NULL) AS text_rows,
    topic_rows - image_rows - text_rows AS unlinked_rows
FROM social_posts
LEFT JOIN fuzzy_match_product USING (row_id)
LEFT JOIN (SELECT DISTINCT image_id, true AS pictured FROM image_matches
    WHERE product_id IS NOT NULL) USING (image_id)
GROUP BY platform
