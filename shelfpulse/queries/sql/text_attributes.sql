-- The attributes in the text of each post and in the name of each offer.
SELECT kind, row_id,
    list_sort(list_concat(
        -- Colours and materials, which count as whole tokens.
        list_intersect(regexp_extract_all(text, '[\pL\pN_-]+'), [
            'white', 'black', 'blue', 'pink', 'green', 'gray', 'grey', 'beige', 'brown', 'yellow',
            'purple', 'red', 'navy', 'cotton', 'organic', 'bamboo', 'wool', 'linen', 'silicone',
            'glass', 'stainless', 'wood']),
        -- Sizes, which count as substrings.
        list_filter([
            'newborn', '0-3m', '3-6m', '6-9m', '9-12m', '12m', '12-18m', '18m', '2t', '3t',
            'one size', 'small', 'medium', 'large'], lambda size: contains(text, size))
    )) AS attributes
FROM (
    SELECT 'post' AS kind, row_id, lower(signal_text) AS text FROM signal_texts
    UNION ALL
    SELECT 'offer', row_id,
        trim(regexp_replace(lower(coalesce(product_name, '')),
            '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g'))
    FROM product_offers
)
