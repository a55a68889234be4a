SELECT row_id, post_id, text_blob, likes, comments, posted_at, product_category
FROM clean_posts JOIN category_by_word USING (row_id) SEMI JOIN filter_topic_posts USING (row_id)
