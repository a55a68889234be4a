SELECT *, trim(product_category || ' | ' || brand || ' | ' || model) AS product_key
FROM (
    SELECT row_id, post_id, product_category, coalesce(brand, 'unknown') AS brand,
        coalesce(list_filter(string_split(signal_text, ' '), lambda token:
            regexp_matches(token, '\p{Lu}') AND NOT (
                regexp_matches(token, '\p{Ll}')
                AND regexp_matches(token, '[\p{Lu}\p{Ll}]\p{Lu}|(^|[^\p{Lu}\p{Ll}])\p{Ll}'))
        )[1], '') AS model
    FROM social_posts
    JOIN signal_texts USING (row_id)
    JOIN category_by_substring USING (row_id)
    JOIN detect_brand USING (row_id)
)
