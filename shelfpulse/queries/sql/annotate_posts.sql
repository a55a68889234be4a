SELECT row_id, caption_clean, hashtags_list, attributes
FROM signal_texts JOIN text_attributes USING (row_id)
WHERE kind = 'post'
