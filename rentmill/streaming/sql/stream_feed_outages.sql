SELECT dataset, received_at AS silent_from,
    lead(received_at) OVER (PARTITION BY dataset ORDER BY received_at) AS resumed_at,
    (coalesce(epoch_us(resumed_at), epoch_us(TIMESTAMP '2026-01-15')) - epoch_us(received_at)) / 3600e6
        AS silent_hours,
    if(silent_hours > 48, 'error', 'warn') AS status
FROM (SELECT DISTINCT dataset, received_at FROM listing_feed)
QUALIFY silent_hours > 25
