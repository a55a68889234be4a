SELECT product_id, currency, count(*) AS offer_count,
    count(DISTINCT marketplace) AS marketplace_count, min(price) AS min_price,
    max(price) AS max_price, max(price) / min(price) AS price_ratio,
    first(url ORDER BY price, url) AS cheapest_url,
    first(marketplace ORDER BY price, url) AS cheapest_marketplace
FROM upsert_current_offers
WHERE product_id IS NOT NULL AND currency IS NOT NULL AND marketplace IS NOT NULL AND price > 0
GROUP BY product_id, currency
HAVING marketplace_count >= 2
