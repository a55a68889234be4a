SELECT row_id, tax_id, note, if(tax_id != '', coalesce(outcome, 'no_page'), NULL) AS outcome,
    source_url, company_name, address, company_status, issued_on, field_count
FROM trimmed_lookups LEFT JOIN first_pages USING (tax_id)
