SELECT tax_id, source_url,
    '{' || string_agg(to_json(label) || ':' || to_json(value), ',' ORDER BY position) || '}'
        AS record
FROM company_fields
GROUP BY tax_id, source_url
