SELECT ['category_brand', 'category', 'brand', 'all'][grouping(category, brand) + 1] AS level,
    category, brand, count(*) AS total_products, coalesce(sum(num_posts), 0)::BIGINT AS total_posts,
    coalesce(sum(total_likes), 0)::BIGINT AS total_likes
FROM unfiltered_view
GROUP BY CUBE (category, brand)
HAVING (grouping(category) = 1 OR category IS NOT NULL)
    AND (grouping(brand) = 1 OR brand IS NOT NULL)
