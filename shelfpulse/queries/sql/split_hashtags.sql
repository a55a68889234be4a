SELECT row_id,
    list_filter(
        list_transform(string_split(coalesce(hashtags, ''), ','), lambda piece:
            regexp_replace(piece, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')),
        lambda piece: piece != '') AS tags
FROM social_posts
