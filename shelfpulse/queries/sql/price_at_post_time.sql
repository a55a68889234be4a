SELECT row_id, links.product_id, posted_at, likes, product_prices.currency,
    count(price) AS offer_count, min(price) AS min_price, median(price) AS median_price,
    max(price) AS max_price
FROM (SELECT DISTINCT row_id, product_id FROM join_image_matches WHERE product_id IS NOT NULL) links
JOIN clean_posts USING (row_id)
LEFT JOIN product_prices USING (product_id)
LEFT JOIN price_sightings AS offers
    ON offers.product_id = links.product_id AND offers.currency = product_prices.currency
    AND seen_at <= posted_at AND posted_at < coalesce(next_at, 'infinity')
GROUP BY ALL
