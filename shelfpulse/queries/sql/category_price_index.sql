WITH closing AS (
    SELECT url, month_start::DATE AS month_start, price_number AS price, currency,
        trim(regexp_replace(lower(category), '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g')) AS category
    FROM typed_offers, (
        SELECT unnest(generate_series(
            date_trunc('month', make_timestamp(epoch_us(min(exported_at)))),
            make_timestamp(epoch_us(max(exported_at))), INTERVAL 1 MONTH)) AS month_start
        FROM product_offers)
    WHERE url IS NOT NULL AND price_number IS NOT NULL
        AND make_timestamp(epoch_us(exported_at)) < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY url, month_start ORDER BY exported_at DESC, row_id DESC) = 1
)
SELECT *, 100 * product(monthly_ratio) OVER (PARTITION BY category ORDER BY month_start)
    AS price_index
FROM (
    SELECT later.category, later.month_start, count(*) AS url_count,
        count(*) FILTER (later.price > earlier.price) AS rise_count,
        count(*) FILTER (later.price < earlier.price) AS fall_count,
        geomean(later.price / earlier.price) AS monthly_ratio
    FROM closing AS later JOIN closing AS earlier USING (url, currency)
    WHERE later.month_start = earlier.month_start + INTERVAL 1 MONTH
        AND later.price > 0 AND earlier.price > 0 AND later.category != ''
    GROUP BY ALL
)
