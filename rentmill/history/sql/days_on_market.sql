WITH sightings AS (
    SELECT *, make_timestamp(epoch_us(_ingested_at))::DATE AS seen_on
    FROM ${silver_history}
    WHERE source_url <> ''
),
pauses AS (
    SELECT *, seen_on - lag(seen_on) OVER (PARTITION BY source_url ORDER BY _ingested_at, row_id) AS pause
    FROM sightings
),
spells AS (
    SELECT *, count(*) FILTER (pause > 28) OVER (PARTITION BY source_url ORDER BY _ingested_at, row_id) AS spell
    FROM pauses
)
SELECT source_url, min(seen_on) AS first_day, max(seen_on) AS last_day,
    last_day - first_day + 1 AS days_listed, count(*) AS sightings,
    first(locality ORDER BY _ingested_at, row_id) AS locality,
    first(state ORDER BY _ingested_at, row_id) AS state
FROM spells
GROUP BY source_url, spell
