WITH batch AS MATERIALIZED (
    SELECT row_number() OVER () AS line,
        * EXCLUDE (row_id, scraped_at, received_at, _ingested_at, _source_file, _pipeline_run_id, _dq_warnings)
    FROM ${feed_cleaned}
),
verdicts AS (
    SELECT dataset, line, rule_id, rule_name,
        found IS NULL OR (check_type = 'not_empty_string' AND found = '') AS is_flagged
    FROM (
        SELECT * FROM batch
        UNPIVOT INCLUDE NULLS (found FOR target_name IN (COLUMNS(* EXCLUDE (line, dataset))))
    )
    JOIN quality_rules USING (dataset, target_name)
    WHERE check_type IN ('not_null', 'not_empty_string')
)
SELECT dataset, rule_id, rule_name, count(*) AS total_rows, count(*) FILTER (is_flagged) AS flagged_rows
FROM verdicts
GROUP BY ALL
UNION ALL
SELECT dataset, NULL, 'any', count(*),
    count(*) FILTER (line IN (SELECT line FROM verdicts WHERE is_flagged))
FROM batch
GROUP BY dataset
