SELECT table_name, if(post IS NULL, 'missing', if(posted, 'known', 'unknown')) AS post_status,
    CASE WHEN product_id IS NULL THEN 'missing'
        WHEN product_id IN (SELECT product_id FROM product_offers) THEN 'known'
        ELSE 'unknown' END AS product_status,
    count(*) AS match_rows, count(*) - count(DISTINCT [post, product_id]) AS repeated_rows
FROM (
    SELECT 'image_matches' AS table_name, image_id AS post, product_id,
        image_id IN (SELECT image_id FROM social_posts) AS posted
    FROM image_matches
    UNION ALL
    SELECT 'post_matches', post_id, product_id, post_id IN (SELECT post_id FROM social_posts)
    FROM post_matches
)
GROUP BY ALL
