SELECT tax_id, coalesce(outcome, 'no_page') AS outcome, tried.page_row_id, run_no,
    coalesce(attempt, 0) AS attempts, company_name
FROM join_lookup_pages
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY tax_id ORDER BY run_no, page_row_id) AS attempt
    FROM (SELECT *, if(fetched_at < '2024-01-01 00:00:00+00', 1, 2) AS run_no FROM assessed_pages)
) AS tried USING (tax_id)
QUALIFY row_number() OVER (
    PARTITION BY tax_id ORDER BY if(outcome = 'ok', attempt, NULL) NULLS LAST, attempt DESC) = 1
