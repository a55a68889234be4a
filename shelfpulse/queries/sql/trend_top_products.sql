SELECT row_number() OVER (ORDER BY engagement_score DESC, post_count DESC, product_key)::INT
    AS rank, *
FROM trend_report
QUALIFY rank <= 10
