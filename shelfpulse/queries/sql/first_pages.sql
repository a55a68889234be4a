-- The first page saved for each id, assessed.
SELECT * FROM assessed_pages
QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY page_row_id) = 1
