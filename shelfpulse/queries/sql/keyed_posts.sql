-- Each post's product key with its typed values.
SELECT extract_product_signals.*, likes, comments, posted_at
FROM extract_product_signals JOIN clean_posts USING (row_id)
