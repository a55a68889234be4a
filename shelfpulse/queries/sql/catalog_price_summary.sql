SELECT product_id, min(price_number) AS price_min, median(price_number) AS price_median,
    max(price_number) AS price_max, avg(rating_number) AS avg_rating,
    any_value(url ORDER BY row_id) AS example_url
FROM typed_offers
WHERE product_id IS NOT NULL
GROUP BY product_id
