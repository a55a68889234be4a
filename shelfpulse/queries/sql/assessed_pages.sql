-- Every page's id and outcome, with the main facts of the good ones.
SELECT *
FROM (
    SELECT row_id AS page_row_id, fetched_at, request_url[length(prefix) + 1:] AS tax_id, CASE
        WHEN status IS NULL OR status != 200 THEN 'bad_status'
        WHEN NOT contains(replace(page_text.page_text, '-', ''), replace(tax_id, '-', ''))
            THEN 'id_not_in_page'
        WHEN filled IS NULL THEN 'no_data'
        ELSE 'ok' END AS outcome,
        if(outcome = 'ok', final_url, NULL) AS source_url
    FROM (SELECT *, 'https://registry.example/Search/?type=auto&q=' AS prefix FROM registry_pages)
    JOIN page_text USING (row_id)
    LEFT JOIN (SELECT DISTINCT page_row_id AS filled FROM page_fields) ON filled = row_id
    WHERE starts_with(request_url, prefix)
        AND NOT regexp_full_match(tax_id, '[\t-\r\x1c-\x1f\x85\pZ]*')
)
LEFT JOIN (
    SELECT page_row_id, 'ok' AS outcome,
        max(value) FILTER (label = 'Tên doanh nghiệp') AS company_name,
        max(value) FILTER (label = 'Địa chỉ') AS address,
        max(value) FILTER (label = 'Trạng thái') AS company_status,
        max(value) FILTER (label = 'Ngày cấp') AS issued_on,
        count(*)::INT AS field_count
    FROM page_fields
    GROUP BY page_row_id
) USING (page_row_id, outcome)
