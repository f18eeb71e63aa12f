WITH counted AS (
    SELECT column_name, found, count(*) AS n
    FROM (SELECT * EXCLUDE (row_id, _ingested_at, _source_file, _pipeline_run_id, _dq_warnings) FROM bronze_rentals)
    UNPIVOT INCLUDE NULLS (found FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
    coalesce(max(n) FILTER (found IS NULL), 0) AS null_rows,
    coalesce(max(n) FILTER (found = ''), 0) AS empty_rows,
    count(found) AS distinct_values,
    max(length(found)) AS max_length,
    first(found ORDER BY n DESC, found) FILTER (found IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (found IS NOT NULL), 0) AS top_rows
FROM counted
GROUP BY column_name
