WITH batch AS ${silver_feed},
silver AS (SELECT * FROM ${silver_history} UNION ALL BY NAME SELECT * FROM batch)
SELECT *, EXISTS (
    SELECT 1 FROM batch AS b
    WHERE b.has_valid_price AND b.locality = s.locality AND b.state IS NOT DISTINCT FROM s.state
) AS touched
FROM ${suburb_table} AS s
