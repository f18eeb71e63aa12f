SELECT 'silver' AS layer, 'silver_rentals' AS table_name, count(*) AS stored_rows,
    count(*) AS listings, max(_ingested_at) AS last_ingested_at
FROM ${silver_history}
UNION ALL
SELECT 'gold', 'gold_suburb_summary', count(*), coalesce(sum(total_listings), 0)::BIGINT,
    max(last_ingested_at)
FROM ${gold_suburb_summary}
UNION ALL
SELECT 'gold', 'gold_property_type', count(*), coalesce(sum(total_listings), 0)::BIGINT,
    max(last_ingested_at)
FROM ${gold_property_type}
UNION ALL
SELECT 'gold', 'gold_state_summary', count(*), coalesce(sum(total_listings), 0)::BIGINT,
    max(last_ingested_at)
FROM ${gold_state_summary}
