WITH newest AS (
    SELECT * EXCLUDE (dataset, scraped_at, received_at)
    FROM ${feed_cleaned}
    WHERE source_url <> ''
    QUALIFY row_number() OVER (
        PARTITION BY source_url ORDER BY scraped_at DESC NULLS LAST, row_id DESC
    ) = 1
)
SELECT * FROM bronze_rentals ANTI JOIN newest USING (source_url)
UNION ALL BY NAME
SELECT * FROM newest
