SELECT totals.*, product_name, brand, model, category, product_prices.* EXCLUDE (product_id)
FROM (
    SELECT product_id, count(DISTINCT links.post_id) AS num_posts,
        sum(likes)::BIGINT AS total_likes, sum(comments)::BIGINT AS total_comments,
        avg(likes) AS avg_likes, avg(comments) AS avg_comments,
        count(*) FILTER (posted_at >= TIMESTAMP '2024-06-01' - INTERVAL 90 DAY) AS recent_post_count
    FROM join_image_matches AS links JOIN clean_posts USING (row_id)
    WHERE product_id IS NOT NULL
    GROUP BY product_id
) AS totals
LEFT JOIN product_dimension USING (product_id)
LEFT JOIN product_prices USING (product_id)
