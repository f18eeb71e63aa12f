SELECT run_id, run_status, rows_written, coalesce(found, 0) AS stored_rows,
    stored_rows - rows_written AS difference,
    CASE WHEN run_status IS NULL THEN 'unlogged' WHEN found IS NULL THEN 'empty'
        WHEN rows_written IS NULL THEN 'unreported' WHEN found <> rows_written THEN 'mismatch'
        ELSE 'match' END AS verdict
FROM load_runs
FULL JOIN (SELECT _pipeline_run_id AS run_id, count(*) AS found FROM bronze_rentals GROUP BY 1) USING (run_id)
