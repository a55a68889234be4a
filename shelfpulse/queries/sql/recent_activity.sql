SELECT row_number() OVER (ORDER BY recent_post_count DESC, product_id)::INT AS rank,
    product_id, product_name, recent_post_count, num_posts
FROM unfiltered_view
QUALIFY rank <= 20
