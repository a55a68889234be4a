SELECT url, row_id, product_id, price_number AS price, currency, marketplace,
    make_timestamp(epoch_us(min(exported_at) OVER sightings)) AS first_seen_at,
    make_timestamp(epoch_us(exported_at)) AS last_seen_at, count(*) OVER sightings AS times_seen
FROM typed_offers
WHERE url IS NOT NULL
WINDOW sightings AS (PARTITION BY url)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY exported_at DESC, row_id DESC) = 1
