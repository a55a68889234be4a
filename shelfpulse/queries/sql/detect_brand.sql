SELECT row_id, first(brand ORDER BY length(brand) DESC, brand) AS brand
FROM signal_texts
LEFT JOIN (
    SELECT DISTINCT
        trim(regexp_replace(lower(coalesce(brand, '')), '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'))
            AS brand
    FROM product_offers
) ON brand != '' AND contains(signal_text, brand)
GROUP BY row_id
