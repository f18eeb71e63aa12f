SELECT record_id, dataset, received_at FROM listing_feed WHERE scraped_at IS NULL
