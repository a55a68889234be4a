SELECT market, row_id, list_sort(list(DISTINCT word)) AS keywords
FROM (
    SELECT market, row_id, lower(keyword) AS word, ' ' || text_blob || ' ' AS text,
        unnest(range(2, length(text_blob) + 2)) AS start
    FROM clean_posts JOIN market_keywords ON contains(text_blob, lower(keyword))
    WHERE market IS NOT NULL AND NOT regexp_full_match(keyword, '[\t-\r\x1c-\x1f\x85\pZ]*')
)
WHERE CASE WHEN substr(text, start, length(word)) = word THEN NOT regexp_matches(
    substr(text, start - 1, 1) || substr(text, start + length(word), 1), '[\pL\pN_]') END
GROUP BY market, row_id
