SELECT DISTINCT row_id AS record_id, locality, state, weekly_rent::DOUBLE AS weekly_rent,
    median_weekly_rent, if(f.weekly_rent < median_weekly_rent, 'low', 'high') AS direction
FROM ${silver_feed} AS f
JOIN ${gold_suburb_summary} USING (locality, state)
WHERE has_valid_price AND total_listings >= 20
    AND f.weekly_rent NOT BETWEEN median_weekly_rent / 2 AND median_weekly_rent * 2
