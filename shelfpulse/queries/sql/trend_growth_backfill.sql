SELECT product_key, as_of::DATE AS as_of,
    count(*) FILTER (posted_at >= as_of - INTERVAL 3 MONTH) AS recent_posts,
    count(*) - recent_posts AS prior_posts, (recent_posts + 1) / (prior_posts + 1) AS trend_growth
FROM keyed_posts
JOIN (
    SELECT unnest(generate_series(date_trunc('month', min(posted_at)),
        date_trunc('month', max(posted_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS as_of
    FROM clean_posts
) ON posted_at < as_of AND posted_at >= as_of - INTERVAL 6 MONTH
GROUP BY product_key, as_of
