SELECT record_id, count(*) AS n_records FROM listing_feed GROUP BY record_id HAVING count(*) > 1
