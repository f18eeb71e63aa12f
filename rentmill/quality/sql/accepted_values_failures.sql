SELECT state, count(*) AS n_records
FROM ${silver_history}
WHERE state NOT IN ('NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT')
GROUP BY state
