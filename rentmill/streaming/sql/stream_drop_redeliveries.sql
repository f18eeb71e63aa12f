SELECT DISTINCT record_id, dataset, scraped_at, received_at, url, price_display,
    (epoch_us(received_at) - epoch_us(scraped_at) > 25 * 3600e6) IS TRUE AS is_late
FROM listing_feed
