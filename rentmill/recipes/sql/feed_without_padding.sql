SELECT record_id, regexp_replace(
    COLUMNS(* EXCLUDE (record_id)), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
)
FROM ${feed_fields}
