SELECT * EXCLUDE (dataset, scraped_at, received_at) REPLACE (
    weekly_rent::DOUBLE AS weekly_rent, received_at AS _ingested_at,
    dataset || '.csv' AS _source_file, 'stream-1' AS _pipeline_run_id
)
FROM ${silver_feed}
