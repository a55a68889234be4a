SELECT entered_id, lookup_rows, tax_id, coalesce(outcome, 'no_page') AS outcome, company_name
FROM (
    SELECT tax_id AS entered_id, lookup_rows, CASE
        WHEN regexp_full_match(tax_id, '[0-9]{1,9}') THEN lpad(tax_id, 10, '0')
        WHEN regexp_full_match(tax_id, '[0-9]{11,12}') THEN lpad(tax_id, 13, '0')
        WHEN regexp_full_match(tax_id, '[0-9]{1,9}-[0-9]{3}') THEN lpad(tax_id, 14, '0')
        END AS tax_id
    FROM join_lookup_pages
)
LEFT JOIN first_pages USING (tax_id)
WHERE tax_id IS NOT NULL
