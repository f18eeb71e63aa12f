-- The Silver rows of the stored history.
SELECT * FROM ${typed_history} WHERE has_valid_locality
