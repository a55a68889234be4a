-- Listings with their price trimmed, and read where it is readable.
SELECT *,
    CASE WHEN regexp_full_match(price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(price AS DOUBLE)) THEN try_cast(price AS DOUBLE) END AS price_number
FROM (
    SELECT * REPLACE (
        regexp_replace(price, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
            AS price)
    FROM shop_listings
)
