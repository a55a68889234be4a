SELECT product_key, category, post_count, engagement_score, trend_growth,
    row_number() OVER (
        PARTITION BY category ORDER BY engagement_score DESC, post_count DESC, product_key) AS rank
FROM trend_report
WHERE source = 'no_match' AND NOT (category = 'unknown' AND brand = 'unknown')
