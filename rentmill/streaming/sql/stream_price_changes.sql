WITH records AS (
    SELECT DISTINCT row_id AS record_id, source_url, scraped_at, weekly_rent::DOUBLE AS new_rent
    FROM ${silver_feed}
    WHERE has_valid_price AND scraped_at IS NOT NULL AND source_url <> ''
)
SELECT *, lag(new_rent) OVER (PARTITION BY source_url ORDER BY scraped_at, record_id) AS old_rent,
    if(new_rent > old_rent, 'rise', 'cut') AS direction
FROM records
QUALIFY new_rent <> old_rent
