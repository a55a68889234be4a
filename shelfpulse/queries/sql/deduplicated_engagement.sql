SELECT *
FROM (
    SELECT product_id, count(*) AS num_posts, sum(clean_posts.likes)::BIGINT AS total_likes,
        sum(clean_posts.comments)::BIGINT AS total_comments
    FROM (SELECT max(row_id) AS row_id FROM social_posts WHERE post_id IS NOT NULL GROUP BY post_id)
    JOIN clean_posts USING (row_id)
    JOIN (
        SELECT row_id, first(product_id ORDER BY nullif(score, 'NaN') DESC NULLS LAST, product_id)
            AS product_id
        FROM join_image_matches
        WHERE product_id IS NOT NULL
        GROUP BY row_id
    ) USING (row_id)
    GROUP BY product_id
)
JOIN (
    SELECT product_id, count(*) AS raw_rows, sum(likes)::BIGINT AS raw_likes
    FROM join_image_matches JOIN clean_posts USING (row_id)
    GROUP BY product_id
) USING (product_id)
