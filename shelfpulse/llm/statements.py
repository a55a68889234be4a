"""DuckDB reference SQL for validating the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_NORMALIZED_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

SUBSTRING_DEDUP_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS size
    FROM (SELECT doc_id, {_WORDS_SQL} AS list FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS run
    FROM words
), judged AS (
    SELECT *, place + 49 <= size
        AND doc_id > min(doc_id) OVER (PARTITION BY md5_number(run)) AS repeated
    FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, total, unnest(list) AS line, generate_subscripts(list, 1) AS place
    FROM (
        SELECT *, string_split(text, chr(10)) AS list, count(*) OVER (PARTITION BY source) AS total
        FROM documents)
), marked AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, line) AS pages,
        pages >= 3 AND 50 * pages > total AND regexp_matches(line, '[^\x20\x09-\x0D]') AS removed
    FROM lines
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (removed) AS n_removed,
    if(count(line) = 0, NULL,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '')) AS kept_text
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH worded AS (
    SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS list FROM documents
), windows AS (
    SELECT DISTINCT item_id, size, array_to_string(list[place:place + size - 1], ' ') AS run
    FROM (
        SELECT *, least(13, len(list)) AS size, unnest(range(1, len(list) - size + 2)) AS place
        FROM (SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS_SQL} AS list FROM benchmark))
    WHERE size > 0
), runs AS (
    SELECT doc_id, unnest(list_transform(range(1, len(list) - size + 2), lambda place:
        {{'place': place, 'run': array_to_string(list[place:place + size - 1], ' ')}}),
        recursive := true)
    FROM worded, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
    FROM runs JOIN windows USING (run)
)
SELECT doc_id, any_value(len(list)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

FILTER_AUDIT_SQL = f"""
WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
), judged AS (
    SELECT coalesce(lang, '') AS part, quality = 1 AS good, toxic = 1 AS toxic, concat(
        if(len(list) < 200, 'A', ''),
        if(100 * len(list_distinct(list)) < 50 * len(list), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM (SELECT doc_id, lang, coalesce(text, '') AS body, {_WORDS_SQL} AS list FROM documents)
    LEFT JOIN labels USING (doc_id)
), applied AS (
    SELECT *, filter_order[step] AS filter_name, contains(failed, filter_name) AS fails,
        translate(failed, left(filter_order, step - 1), '') != failed AS gone
    FROM judged, orders, range(1, 6) AS steps(step)
    WHERE length(filter_order) = 5
), counted AS (
    SELECT part, filter_order, step::INTEGER AS step, filter_name,
        count(*) FILTER (NOT gone AND NOT fails) AS kept,
        count(*) FILTER (NOT gone AND fails) AS removed,
        count(*) FILTER (gone AND fails) AS redundant,
        count(*) FILTER (failed = filter_name) AS unique_fails,
        count(*) FILTER (NOT gone AND fails AND good) AS good_lost,
        count(*) FILTER (NOT gone AND fails AND toxic) AS toxic_lost
    FROM applied
    GROUP BY ALL
)
SELECT * EXCLUDE (filter_name),
    (sum(removed) OVER (PARTITION BY part, filter_name))::BIGINT AS shapley, filter_name
FROM counted
"""
