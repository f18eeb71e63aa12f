WITH fields AS (
    SELECT field_name, found, found IN ${null_token_list} AS is_token,
        if(found IN ${null_token_list}, found, regexp_replace(
            regexp_replace(found, '<[^>]*>', '', 'g'),
            '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
        )) AS null_token
    FROM (SELECT * EXCLUDE (record_id) FROM ${feed_fields})
    UNPIVOT (found FOR field_name IN (COLUMNS(*)))
)
SELECT field_name, null_token, count(*) FILTER (is_token) AS nulled_rows,
    count(*) FILTER (NOT is_token) AS surviving_rows
FROM fields
WHERE null_token IN ${null_token_list}
GROUP BY ALL
