SELECT product_id, field_name, count(*) AS value_count, sum(offers)::BIGINT AS offer_count,
    first(value ORDER BY offers DESC, value) AS majority_value, max(offers) AS majority_count
FROM (
    SELECT product_id, field_name, count(*) AS offers,
        trim(regexp_replace(lower(coalesce(text, '')), '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'))
            AS value
    FROM (
        SELECT product_id, unnest(['brand', 'model', 'category', 'currency']) AS field_name,
            unnest([brand, model, category, currency]) AS text
        FROM product_offers
    )
    GROUP BY ALL
)
WHERE product_id IS NOT NULL AND value != ''
GROUP BY product_id, field_name
HAVING value_count >= 2
