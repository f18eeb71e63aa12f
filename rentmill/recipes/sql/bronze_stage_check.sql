SELECT count(*) AS rows_found, '' AS missing_columns,
    4 * count(*) - count(_ingested_at) - count(_source_file) - count(_pipeline_run_id)
        - count(_dq_warnings) AS null_values,
    if(rows_found = 0 OR null_values > 0, 'error', 'pass') AS status
FROM bronze_rentals
