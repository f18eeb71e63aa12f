-- The Silver rows of the feed, still with its dataset and times.
WITH bronze AS ${feed_cleaned}
SELECT * FROM ${typed_rows} WHERE has_valid_locality
