WITH standing AS (
    SELECT product_id, seen_at, coalesce(price_ratio < 1, false) AS discounted, coalesce(
        next_at, (SELECT make_timestamp(epoch_us(max(exported_at))) FROM product_offers)) AS ends_at
    FROM price_sightings AS seen ASOF JOIN offer_price_history AS periods
        ON seen.url = periods.url AND seen_at >= valid_from
    WHERE product_id IS NOT NULL
), stretches AS (
    SELECT borders.product_id, begins, ends, bool_or(discounted) AS discounted
    FROM (
        SELECT *, lead(begins) OVER (PARTITION BY product_id ORDER BY begins) AS ends
        FROM (SELECT DISTINCT product_id, unnest([seen_at, ends_at]) AS begins FROM standing)
    ) AS borders
    JOIN standing
        ON standing.product_id = borders.product_id AND seen_at <= begins AND begins < ends_at
    GROUP BY ALL
), lengths AS (
    SELECT product_id,
        sum(if(discounted, epoch_us(ends) - epoch_us(begins), 0)) / 86400e6 AS discount_days,
        sum(if(discounted, 0, epoch_us(ends) - epoch_us(begins))) / 86400e6 AS regular_days
    FROM stretches
    GROUP BY product_id
), placed AS (
    SELECT posts.product_id, likes, discounted
    FROM price_at_post_time AS posts JOIN stretches
        ON posts.product_id = stretches.product_id AND begins <= posted_at AND posted_at < ends
)
SELECT product_id, discount_days, regular_days,
    count(*) FILTER (discounted) AS discount_posts,
    count(*) FILTER (NOT discounted) AS regular_posts,
    coalesce(sum(likes) FILTER (discounted), 0)::BIGINT AS discount_likes,
    coalesce(sum(likes) FILTER (NOT discounted), 0)::BIGINT AS regular_likes,
    discount_posts / nullif(discount_days, 0) / nullif(regular_posts / nullif(regular_days, 0), 0)
        AS post_lift,
    median(likes) FILTER (discounted) / nullif(median(likes) FILTER (NOT discounted), 0)
        AS likes_lift
FROM lengths LEFT JOIN placed USING (product_id)
GROUP BY product_id, discount_days, regular_days
