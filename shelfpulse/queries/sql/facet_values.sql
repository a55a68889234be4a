SELECT *, row_number() OVER (PARTITION BY facet ORDER BY facet_value) AS position
FROM (
    SELECT 'category' AS facet, category AS facet_value FROM image_only_mart
    UNION SELECT 'brand', brand FROM image_only_mart
)
WHERE facet_value IS NOT NULL
