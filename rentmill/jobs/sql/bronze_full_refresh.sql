SELECT * EXCLUDE (dataset, scraped_at, received_at) FROM ${feed_cleaned}
