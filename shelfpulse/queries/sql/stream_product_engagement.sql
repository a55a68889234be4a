SELECT product_id, count(*) AS linked_rows, count(DISTINCT clean_posts.post_id) AS num_posts,
    sum(likes)::BIGINT AS total_likes, sum(comments)::BIGINT AS total_comments,
    max(posted_at) AS last_posted_at
FROM join_image_matches JOIN clean_posts USING (row_id)
WHERE product_id IS NOT NULL
GROUP BY product_id
