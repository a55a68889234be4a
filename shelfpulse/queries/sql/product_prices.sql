SELECT * EXCLUDE (urls), urls[1] AS price_url_1, urls[2] AS price_url_2, urls[3] AS price_url_3
FROM (
    SELECT product_id, min(price_number) AS min_price, max(price_number) AS max_price,
        median(price_number) AS median_price, avg(price_number) AS avg_price,
        any_value(currency ORDER BY row_id) AS currency, list_sort(list_distinct(list(url))) AS urls
    FROM typed_offers
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
