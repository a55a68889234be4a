SELECT requests.*, row_id AS page_row_id, status, final_url
FROM (
    SELECT tax_id, count(*) AS lookup_rows,
        'https://registry.example/Search/?type=auto&q=' || tax_id AS request_url
    FROM trimmed_lookups
    WHERE tax_id != ''
    GROUP BY tax_id
) AS requests
LEFT JOIN registry_pages USING (request_url)
QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY row_id) = 1
