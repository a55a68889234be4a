SELECT *, if(price > 0 AND previous_price > 0, price / previous_price, NULL) AS price_ratio
FROM (
    SELECT url, period_no, price, currency, min(seen_at) AS valid_from,
        lead(min(seen_at)) OVER periods AS valid_to, max(seen_at) AS last_seen_at,
        count(*) AS times_seen,
        if(lag(currency) OVER periods IS NOT DISTINCT FROM currency, lag(price) OVER periods, NULL)
            AS previous_price
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY url ORDER BY seen_at) AS period_no
        FROM (
            SELECT *, lag(price) OVER seen IS DISTINCT FROM price
                OR lag(currency) OVER seen IS DISTINCT FROM currency AS opens
            FROM price_sightings
            WINDOW seen AS (PARTITION BY url ORDER BY seen_at)))
    GROUP BY url, period_no, price, currency
    WINDOW periods AS (PARTITION BY url ORDER BY period_no)
)
