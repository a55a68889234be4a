SELECT product_key, count(*) FILTER (posted_at >= recent_start) AS recent_posts,
    count(*) FILTER (posted_at < recent_start AND posted_at >= recent_start - INTERVAL 3 MONTH)
        AS prior_posts,
    if(recent_start IS NULL, 0, (recent_posts + 1) / (prior_posts + 1)) AS trend_growth
FROM (SELECT *, max(posted_at) OVER () - INTERVAL 3 MONTH AS recent_start FROM keyed_posts)
GROUP BY product_key, recent_start
HAVING recent_posts + prior_posts > 0 OR recent_start IS NULL
