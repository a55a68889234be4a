SELECT key_popularity.*, trend_growth.trend_growth, product_key AS social_key,
    match_cascade.* EXCLUDE (product_key), catalog_price_summary.*
FROM key_popularity
LEFT JOIN trend_growth USING (product_key)
JOIN match_cascade USING (product_key)
LEFT JOIN catalog_price_summary ON catalog_id = product_id
