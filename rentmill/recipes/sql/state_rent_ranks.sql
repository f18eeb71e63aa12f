WITH listings AS (SELECT *, {state: state} AS market FROM ${priced_history})
SELECT state, total_listings, avg_weekly_rent,
    rank() OVER (ORDER BY avg_weekly_rent DESC) AS national_rent_rank
FROM ${market_measures}
