SELECT row_id, post_id, caption, hashtags, trim(caption || ' ' || hashtags) AS text_blob,
    coalesce(try_cast(trunc(likes_number) AS BIGINT), 0) AS likes,
    coalesce(try_cast(trunc(comments_number) AS BIGINT), 0) AS comments,
    posted_time AS posted_at
FROM (
    SELECT * REPLACE (
        trim(regexp_replace(lower(coalesce(caption, '')), '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'))
            AS caption,
        trim(regexp_replace(lower(coalesce(hashtags, '')), '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'))
            AS hashtags)
    FROM typed_posts
)
