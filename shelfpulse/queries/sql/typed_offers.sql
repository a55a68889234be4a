-- Offers with their price and rating trimmed, and read where they are readable.
SELECT *,
    CASE WHEN regexp_full_match(price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(price AS DOUBLE)) THEN try_cast(price AS DOUBLE) END AS price_number,
    CASE WHEN regexp_full_match(rating, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(rating AS DOUBLE)) THEN try_cast(rating AS DOUBLE) END
        AS rating_number
FROM (
    SELECT * REPLACE (
        regexp_replace(price, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
            AS price,
        regexp_replace(rating, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
            AS rating)
    FROM product_offers
)
