SELECT * FROM listing_feed
