SELECT to_timestamp(floor(epoch(coalesce(scraped_at, received_at)) / 3600) * 3600) AS hour_start,
    count(*) AS total_rows,
    count(*) - count(locality) AS null_localities,
    count(*) FILTER (coalesce(price_display_raw, '') = '') AS empty_prices,
    count(*) FILTER (epoch_us(received_at) - epoch_us(scraped_at) > 25 * 3600e6) AS late_rows,
    if(5 * null_localities > total_rows, 'warn', 'pass') AS status
FROM ${feed_cleaned}
GROUP BY hour_start
