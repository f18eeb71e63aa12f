WITH places AS (
    SELECT state, locality, total_listings, avg_weekly_rent, market_signal,
        row_number() OVER (PARTITION BY state ORDER BY avg_weekly_rent DESC, total_listings DESC, locality)::INT
            AS dearest,
        row_number() OVER (PARTITION BY state ORDER BY avg_weekly_rent, total_listings DESC, locality)::INT
            AS cheapest
    FROM ${gold_suburb_summary}
    WHERE total_listings >= 5 AND state <> ''
)
SELECT * FROM places UNPIVOT (place FOR list_name IN (dearest, cheapest)) WHERE place <= 10
