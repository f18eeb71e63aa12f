SELECT count(*) AS rows_found, 100::BIGINT AS threshold, if(count(*) < 100, 'error', 'pass') AS status
FROM listing_feed
