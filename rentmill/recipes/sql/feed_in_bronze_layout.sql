SELECT *, NULL::VARCHAR AS _ingested_at, NULL::VARCHAR AS _source_file,
    NULL::VARCHAR AS _pipeline_run_id, NULL::VARCHAR AS _dq_warnings
FROM ${feed_under_bronze_names}
