SELECT row_id, social_posts.post_id, image_id, product_id, score
FROM filter_topic_posts
JOIN social_posts USING (row_id)
LEFT JOIN image_matches USING (image_id)
