SELECT table_name, column_name, count(*) AS row_count,
    count(*) FILTER (coalesce(text, '') = '') AS missing_count,
    count(*) FILTER (text != '' AND number IS NULL) AS unreadable_count,
    count(number) AS readable_count, count(*) FILTER (number < 0) AS negative_count
FROM (
    SELECT 'social_posts', 'likes', likes, likes_number FROM typed_posts
    UNION ALL SELECT 'social_posts', 'comments', comments, comments_number FROM typed_posts
    UNION ALL SELECT 'social_posts', 'posted_at', posted_at, year(posted_time) FROM typed_posts
    UNION ALL SELECT 'product_offers', 'price', price, price_number FROM typed_offers
    UNION ALL SELECT 'product_offers', 'rating', rating, rating_number FROM typed_offers
    UNION ALL SELECT 'shop_listings', 'price', price, price_number FROM typed_listings
) AS cells (table_name, column_name, text, number)
GROUP BY table_name, column_name
