WITH shares AS (
    SELECT *, post_rows / sum(post_rows) OVER (PARTITION BY month_start, product_category) AS share
    FROM (
        SELECT date_trunc('month', posted_at)::DATE AS month_start, product_category, brand,
            count(*) AS post_rows, sum(likes + comments)::BIGINT AS engagement
        FROM keyed_posts
        WHERE posted_at IS NOT NULL
        GROUP BY ALL
    )
)
SELECT *, (
    SELECT sum(if(earlier.brand = later.brand, earlier.share, 0))
    FROM shares AS earlier
    WHERE earlier.product_category = later.product_category
        AND earlier.month_start = later.month_start - INTERVAL 1 MONTH
) AS previous_share
FROM shares AS later
