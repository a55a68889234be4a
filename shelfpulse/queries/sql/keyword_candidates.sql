SELECT tag, count(*) AS post_rows, count(*) FILTER (text_blob IS NULL) AS off_topic_rows,
    count(*) FILTER (text_blob IS NULL AND pictured) AS missed_rows,
    missed_rows / off_topic_rows AS hit_rate
FROM post_tags
JOIN social_posts USING (row_id)
LEFT JOIN filter_topic_posts USING (row_id)
LEFT JOIN (SELECT DISTINCT image_id, true AS pictured FROM image_matches
    WHERE product_id IS NOT NULL) USING (image_id)
GROUP BY tag
HAVING missed_rows > 0
