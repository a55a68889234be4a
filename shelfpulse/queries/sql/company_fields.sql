SELECT tax_id, label, value, position, final_url AS source_url
FROM lookup_outcomes JOIN join_lookup_pages USING (tax_id) JOIN page_fields USING (page_row_id)
WHERE outcome = 'ok'
