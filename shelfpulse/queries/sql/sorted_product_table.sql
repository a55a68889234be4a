SELECT product_id,
    row_number() OVER (ORDER BY num_posts DESC, product_id) AS position_by_posts,
    row_number() OVER (ORDER BY total_likes DESC, product_id) AS position_by_likes,
    row_number() OVER (ORDER BY round(median_price, 6) DESC, product_id) AS position_by_price,
    product_name, brand, model, category, num_posts, total_likes, avg_likes, median_price,
    currency, price_url_1, price_url_2, price_url_3
FROM unfiltered_view
