SELECT post_id, row_id, text_blob, likes, comments, posted_at,
    count(*) OVER exports AS export_count, likes - first(likes) OVER exports AS likes_gained
FROM clean_posts JOIN (SELECT row_id, exported_at FROM social_posts) USING (row_id)
WHERE post_id IS NOT NULL
WINDOW exports AS (PARTITION BY post_id ORDER BY exported_at, row_id)
QUALIFY lead(row_id) OVER exports IS NULL
