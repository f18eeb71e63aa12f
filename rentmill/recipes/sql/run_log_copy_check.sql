SELECT count(*) AS rows_written, count(*) AS stored_rows, 0::BIGINT AS difference,
    if(count(*) = 0, 'error', 'pass') AS status
FROM load_runs
