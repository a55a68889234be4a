SELECT file_id, sheet_row, code AS supplier_code, note, if(outcome = 'ok', code, NULL) AS tax_id,
    if(code != '', coalesce(outcome, 'no_page'), NULL) AS outcome,
    source_url, company_name, address, company_status, issued_on, field_count
FROM (
    SELECT *,
        regexp_replace(supplier_code,
            '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
            AS code
    FROM supplier_sheets
)
LEFT JOIN first_pages ON code = tax_id
