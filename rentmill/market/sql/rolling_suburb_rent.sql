WITH listings AS ${priced_history}
SELECT d.*, count(*) AS window_listings, avg(weekly_rent) AS avg_weekly_rent,
    median(rent) AS median_weekly_rent
FROM (SELECT DISTINCT locality, state, load_day FROM listings) AS d
JOIN listings AS l ON l.locality = d.locality AND l.state IS NOT DISTINCT FROM d.state
    AND l.load_day BETWEEN d.load_day - 89 AND d.load_day
GROUP BY d.locality, d.state, d.load_day
