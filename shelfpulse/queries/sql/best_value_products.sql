WITH rivals AS (
    SELECT *, count(*) OVER (PARTITION BY category, currency) AS group_size
    FROM (
        SELECT product_id,
            trim(regexp_replace(lower(described.category), '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'))
                AS category,
            priced.currency,
            (
                SELECT median(price_number) FROM typed_offers AS own
                WHERE own.product_id = priced.product_id AND own.currency = priced.currency
                    AND price_number > 0
            ) AS median_price,
            avg_rating, coalesce(num_posts, 0) AS num_posts
        FROM product_dimension AS described
        JOIN product_prices AS priced USING (product_id)
        JOIN catalog_price_summary USING (product_id)
        LEFT JOIN image_only_mart USING (product_id))
    WHERE category != '' AND median_price IS NOT NULL AND avg_rating IS NOT NULL
)
SELECT * FROM rivals AS own
WHERE NOT EXISTS (
    SELECT 1 FROM rivals AS other
    WHERE other.category = own.category AND other.currency = own.currency
        AND round(other.median_price, 6) <= round(own.median_price, 6)
        AND round(other.avg_rating, 6) >= round(own.avg_rating, 6)
        AND other.num_posts >= own.num_posts
        AND (round(other.median_price, 6) < round(own.median_price, 6)
            OR round(other.avg_rating, 6) > round(own.avg_rating, 6)
            OR other.num_posts > own.num_posts))
