SELECT row_number() OVER (ORDER BY post_count DESC, total_likes DESC, product_category)::INT
    AS rank, *
FROM (
    SELECT product_category, count(DISTINCT post_id) AS post_count,
        sum(likes)::BIGINT AS total_likes, sum(comments)::BIGINT AS total_comments,
        avg(likes) AS avg_engagement
    FROM category_by_substring JOIN clean_posts USING (row_id)
    GROUP BY product_category
)
QUALIFY rank <= 10
