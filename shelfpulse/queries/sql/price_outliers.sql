SELECT row_id, product_id, currency, url, price_number AS price, catalog_median,
    price_number / catalog_median AS price_ratio
FROM (
    SELECT *, median(price_number) OVER (PARTITION BY product_id, currency) AS catalog_median
    FROM typed_offers
    WHERE product_id IS NOT NULL AND currency IS NOT NULL
)
WHERE catalog_median > 0
    AND (price_number >= 10 * catalog_median OR 10 * price_number <= catalog_median)
