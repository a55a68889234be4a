WITH categorized AS (
    SELECT product_category, attributes, count(*) OVER (PARTITION BY product_category) AS all_rows
    FROM category_by_substring JOIN annotate_posts USING (row_id)
    WHERE product_category != 'unknown'
)
SELECT product_category, attribute, count(*) AS post_rows, count(*) / all_rows AS post_share, (
    SELECT count(DISTINCT product_id)
    FROM product_offers JOIN text_attributes USING (row_id)
    WHERE kind = 'offer' AND list_contains(attributes, attribute) AND product_category =
        trim(regexp_replace(lower(coalesce(category, '')), '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'))
) AS product_count
FROM (SELECT product_category, all_rows, unnest(attributes) AS attribute FROM categorized)
GROUP BY product_category, attribute, all_rows
