WITH silver AS (SELECT * REPLACE (received_at AS _ingested_at) FROM ${silver_feed})
SELECT locality, state, total_listings, avg_weekly_rent, min_weekly_rent, max_weekly_rent,
    market_signal, last_ingested_at AS last_received_at
FROM ${suburb_table}
