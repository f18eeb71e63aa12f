WITH kept AS (
    SELECT source_url, _ingested_at, rent
    FROM ${priced_history}
    WHERE source_url <> ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY source_url, _ingested_at)
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY source_url ORDER BY _ingested_at)
        - row_number() OVER (PARTITION BY source_url, rent ORDER BY _ingested_at) AS island
    FROM kept
),
periods AS (
    SELECT source_url, rent, min(_ingested_at) AS valid_from, count(*) AS sightings
    FROM islands
    GROUP BY source_url, rent, island
)
SELECT source_url, valid_from, lead(valid_from) OVER in_order AS valid_to, rent AS weekly_rent,
    lag(rent) OVER in_order AS previous_rent, sightings
FROM periods
WINDOW in_order AS (PARTITION BY source_url ORDER BY valid_from)
