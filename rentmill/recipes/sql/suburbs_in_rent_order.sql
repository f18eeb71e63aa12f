SELECT locality, state, total_listings, avg_weekly_rent
FROM ${gold_suburb_summary}
ORDER BY state NULLS LAST, avg_weekly_rent DESC, locality
