SELECT count(DISTINCT product_id) AS total_products,
    coalesce(sum(num_posts), 0)::BIGINT AS total_posts,
    (SELECT if(count(*) = 0, 0, min(min_price)) FROM image_only_mart) AS price_low,
    (SELECT if(count(*) = 0, 0, max(max_price)) FROM image_only_mart) AS price_high
FROM unfiltered_view
WHERE category IN (SELECT facet_value FROM facet_values WHERE facet = 'category' AND position <= 5)
    OR (SELECT count(category) = 0 FROM image_only_mart)
