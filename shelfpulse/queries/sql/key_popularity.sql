SELECT product_key, first(product_category ORDER BY row_id) AS category,
    first(brand ORDER BY row_id) AS brand, first(model ORDER BY row_id) AS model,
    coalesce(array_to_string(list_sort(list_distinct(flatten(list(attributes)))), ', '), '')
        AS example_attributes,
    count(DISTINCT post_id) AS post_count, sum(likes)::BIGINT AS total_likes,
    sum(comments)::BIGINT AS total_comments, median(likes) AS median_engagement,
    total_likes + total_comments AS engagement_score
FROM keyed_posts JOIN annotate_posts USING (row_id)
GROUP BY product_key
