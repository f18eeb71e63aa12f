SELECT _source_file,
    date_trunc('month', make_timestamp(epoch_us(_ingested_at)))::DATE AS load_month,
    count(*) - count(run_id) AS kept_rows,
    count(run_id) AS quarantined_rows,
    count(DISTINCT run_id) AS failed_runs
FROM bronze_rentals
LEFT JOIN load_runs ON run_id = _pipeline_run_id AND run_status = 'failed'
GROUP BY ALL
