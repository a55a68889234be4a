-- Posts with their counts and time trimmed, and read where they are readable.
SELECT *,
    CASE WHEN regexp_full_match(likes, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(likes AS DOUBLE)) THEN try_cast(likes AS DOUBLE) END AS likes_number,
    CASE WHEN regexp_full_match(comments, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(comments AS DOUBLE)) THEN try_cast(comments AS DOUBLE) END
        AS comments_number,
    CASE WHEN regexp_full_match(posted_at,
            '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
        THEN if(regexp_matches(posted_at, '[+-]\d\d:\d\d$'),
            make_timestamp(epoch_us(try_cast(posted_at AS TIMESTAMPTZ))),
            try_cast(posted_at AS TIMESTAMP))
    END AS posted_time
FROM (
    SELECT * REPLACE (
        regexp_replace(likes, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
            AS likes,
        regexp_replace(comments, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
            AS comments,
        regexp_replace(posted_at, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
            AS posted_at)
    FROM social_posts
)
