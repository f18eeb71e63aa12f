WITH present AS ${feed_present}
SELECT * EXCLUDE (dataset, scraped_at, received_at) FROM ${stripped_and_flagged}
