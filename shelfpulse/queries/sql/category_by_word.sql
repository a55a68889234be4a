-- The default whole-word categories, in order of priority.
SELECT row_id, CASE
    WHEN regexp_matches(text_blob, '(^|[^\pL\pN_])(stroller|pram|pushchair)($|[^\pL\pN_])')
        THEN 'stroller'
    WHEN regexp_matches(text_blob, '(^|[^\pL\pN_])(crib|cot|bassinet)($|[^\pL\pN_])')
        THEN 'crib'
    WHEN regexp_matches(text_blob, '(^|[^\pL\pN_])(bottle|feeding bottle)($|[^\pL\pN_])')
        THEN 'baby bottle'
    WHEN regexp_matches(text_blob, '(^|[^\pL\pN_])(pacifier|soother|dummy)($|[^\pL\pN_])')
        THEN 'pacifier'
    WHEN regexp_matches(text_blob, '(^|[^\pL\pN_])(diaper|nappy)($|[^\pL\pN_])')
        THEN 'diaper'
    WHEN regexp_matches(text_blob, '(^|[^\pL\pN_])(onesie|bodysuit)($|[^\pL\pN_])')
        THEN 'onesie'
    WHEN regexp_matches(text_blob, '(^|[^\pL\pN_])(carrier|wrap|sling)($|[^\pL\pN_])')
        THEN 'carrier'
    WHEN regexp_matches(text_blob, '(^|[^\pL\pN_])(car seat|infant seat)($|[^\pL\pN_])')
        THEN 'car seat'
    WHEN regexp_matches(text_blob, '(^|[^\pL\pN_])(high chair)($|[^\pL\pN_])')
        THEN 'high chair'
    END AS product_category
FROM clean_posts
