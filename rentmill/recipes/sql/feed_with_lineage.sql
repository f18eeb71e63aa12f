SELECT record_id, url, TIMESTAMPTZ '2026-01-15 00:00:00+00' AS _ingested_at,
    'listings.csv' AS _source_file, 'run-1' AS _pipeline_run_id
FROM listing_feed
