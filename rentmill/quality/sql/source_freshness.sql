SELECT if(grouping(_source_file) = 1, 'table', 'source') AS checked, _source_file,
    max(_ingested_at) AS last_ingested_at,
    (epoch_us(TIMESTAMP '2026-01-01') - epoch_us(max(_ingested_at))) / 3600e6 AS age_hours,
    CASE WHEN age_hours <= 25 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM bronze_rentals
GROUP BY ROLLUP (_source_file)
