-- The last priced row of each url and export, with the time of the url's next one.
SELECT *, lead(seen_at) OVER (PARTITION BY url ORDER BY seen_at) AS next_at
FROM (
    SELECT url, product_id, price_number AS price, currency,
        make_timestamp(epoch_us(exported_at)) AS seen_at
    FROM typed_offers
    WHERE url IS NOT NULL AND price_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, exported_at ORDER BY row_id DESC) = 1
)
