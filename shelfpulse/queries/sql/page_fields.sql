-- The first value of each label on each page, the heading first.
SELECT row_id AS page_row_id, label, first(value ORDER BY position) AS value,
    row_number() OVER (PARTITION BY row_id ORDER BY min(position))::INT AS position
FROM (
    SELECT row_id, 0 AS position, 'Tên doanh nghiệp' AS label, heading AS value
    FROM page_text WHERE heading IS NOT NULL
    UNION ALL SELECT row_id, position, label, value FROM page_table_pairs
)
WHERE label NOT IN ('tax_id', 'source_url')
GROUP BY row_id, label
