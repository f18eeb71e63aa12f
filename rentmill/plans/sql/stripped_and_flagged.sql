-- The relation "present" stripped of white space, with lineage and warnings.
SELECT *,
    TIMESTAMPTZ '2026-01-15 00:00:00+00' AS _ingested_at,
    'listings.csv' AS _source_file,
    'run-1' AS _pipeline_run_id,
    concat_ws('|',
        CASE WHEN locality IS NULL THEN 'WARN:not_null_locality:null_locality' END,
        CASE WHEN coalesce(price_display_raw, '') = ''
            THEN 'WARN:price_not_empty:empty_price_display_raw' END
    ) AS _dq_warnings
FROM (
    SELECT row_id, dataset, scraped_at, received_at,
        regexp_replace(
            COLUMNS(* EXCLUDE (row_id, dataset, scraped_at, received_at)),
            '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
        )
    FROM present
)
