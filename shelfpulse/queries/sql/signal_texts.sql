-- Each post's normalized caption and its tags, apart and joined.
SELECT row_id, clean_posts.caption AS caption_clean,
    regexp_extract_all(coalesce(social_posts.hashtags, ''), '#([\pL\pN_]+)', 1) AS hashtags_list,
    caption_clean || ' ' || coalesce(array_to_string(hashtags_list, ' '), '') AS signal_text
FROM social_posts JOIN clean_posts USING (row_id)
