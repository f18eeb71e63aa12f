-- The record number and the listing fields of the raw feed.
SELECT * EXCLUDE (dataset, scraped_at, received_at, headline, street_address, bond) FROM listing_feed
