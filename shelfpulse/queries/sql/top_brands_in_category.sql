SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY sum(num_posts) DESC, brand)::INT AS rank,
    brand, sum(num_posts)::BIGINT AS num_posts
FROM unfiltered_view
WHERE category IS NOT NULL AND brand IS NOT NULL
GROUP BY category, brand
QUALIFY rank <= 10
