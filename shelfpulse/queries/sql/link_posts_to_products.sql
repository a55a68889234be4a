SELECT row_id, post_id, coalesce(images.product_id, texts.product_id) AS product_id,
    CASE WHEN images.product_id IS NULL THEN texts.score END AS text_match_score
FROM join_image_matches AS images JOIN fuzzy_match_product AS texts USING (row_id)
