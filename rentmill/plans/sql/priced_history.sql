-- The Silver rows with a usable rent, with that rent also as a double and their UTC day.
SELECT *, weekly_rent::DOUBLE AS rent, make_timestamp(epoch_us(_ingested_at))::DATE AS load_day
FROM ${silver_history}
WHERE has_valid_price
