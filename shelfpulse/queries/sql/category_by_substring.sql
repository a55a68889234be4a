-- The default substring categories, in order of priority.
SELECT row_id, CASE
    WHEN regexp_matches(signal_text, 'stroller|pram|buggy') THEN 'stroller'
    WHEN regexp_matches(signal_text, 'bottle') THEN 'baby bottle'
    WHEN regexp_matches(signal_text, 'onesie|bodysuit|romper') THEN 'onesie'
    WHEN regexp_matches(signal_text, 'crib|cot|bassinet') THEN 'crib'
    WHEN regexp_matches(signal_text, 'diaper|nappy|pampers') THEN 'diaper'
    WHEN regexp_matches(signal_text, 'carrier|wrap|sling') THEN 'carrier'
    WHEN regexp_matches(signal_text, 'car seat|infant seat') THEN 'car seat'
    WHEN regexp_matches(signal_text, 'pacifier|dummy|soother') THEN 'pacifier'
    WHEN regexp_matches(signal_text, 'toy|rattle|teether') THEN 'toy'
    ELSE 'unknown' END AS product_category
FROM signal_texts
