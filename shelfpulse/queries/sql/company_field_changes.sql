WITH successive AS (
    SELECT tax_id, page_row_id, make_timestamp(epoch_us(fetched_at)) AS changed_at,
        lag(page_row_id) OVER (PARTITION BY tax_id ORDER BY fetched_at, page_row_id) AS earlier
    FROM assessed_pages
    WHERE outcome = 'ok'
)
SELECT tax_id, successive.page_row_id, changed_at, label,
    max(value) FILTER (page_fields.page_row_id = earlier) AS old_value,
    max(value) FILTER (page_fields.page_row_id != earlier) AS new_value
FROM successive JOIN page_fields ON page_fields.page_row_id IN (earlier, successive.page_row_id)
WHERE earlier IS NOT NULL
GROUP BY ALL
HAVING old_value IS DISTINCT FROM new_value
