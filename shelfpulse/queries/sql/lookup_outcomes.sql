SELECT tax_id, coalesce(outcome, 'no_page') AS outcome
FROM join_lookup_pages LEFT JOIN assessed_pages USING (tax_id, page_row_id)
