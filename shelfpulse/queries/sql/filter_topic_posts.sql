SELECT row_id, post_id, text_blob
FROM clean_posts
-- The default topic keywords.
WHERE regexp_matches(text_blob, '(^|[^\pL\pN_])(baby|newborn|infant|stroller|pram|crib|cot|diaper|'
    || 'nappy|bottle|pacifier|onesie|swaddle|carrier|sling|car seat|high chair)($|[^\pL\pN_])')
