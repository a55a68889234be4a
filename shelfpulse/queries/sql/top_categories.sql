SELECT row_number() OVER (ORDER BY sum(num_posts) DESC, category)::INT AS rank, category,
    sum(num_posts)::BIGINT AS num_posts
FROM unfiltered_view
WHERE category IS NOT NULL
GROUP BY category
QUALIFY rank <= 10
