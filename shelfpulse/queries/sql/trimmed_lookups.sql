-- The lookup list with its ids trimmed.
SELECT * REPLACE (
    regexp_replace(tax_id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
        AS tax_id)
FROM tax_lookups
