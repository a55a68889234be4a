-- The distinct lower-cased hashtags of each post.
SELECT DISTINCT row_id, lower(unnest(hashtags_list)) AS tag FROM signal_texts
