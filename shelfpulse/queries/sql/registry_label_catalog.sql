SELECT label, row_number() OVER (ORDER BY min([first_row, position]))::INT AS column_no,
    count(*) AS company_count, count(*) FILTER (value != '') AS filled_count
FROM company_fields
JOIN (SELECT tax_id, min(row_id) AS first_row FROM trimmed_lookups GROUP BY tax_id) USING (tax_id)
GROUP BY label
