SELECT posted_at::DATE AS post_day, product_category, count(*) FILTER (NOT late) AS post_rows,
    coalesce(sum(likes) FILTER (NOT late), 0)::BIGINT AS total_likes,
    coalesce(sum(comments) FILTER (NOT late), 0)::BIGINT AS total_comments,
    count(*) FILTER (late) AS late_rows
FROM (
    SELECT clean_posts.*,
        make_timestamp(epoch_us(exported_at)) > clean_posts.posted_at + INTERVAL 7 DAY AS late
    FROM clean_posts JOIN social_posts USING (row_id)
)
JOIN category_by_substring USING (row_id)
WHERE posted_at IS NOT NULL
GROUP BY post_day, product_category
