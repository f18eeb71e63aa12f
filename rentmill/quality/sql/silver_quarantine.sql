WITH bronze AS (SELECT * FROM bronze_rentals)
SELECT row_id, column_name, reason, raw_value, b._pipeline_run_id
FROM bronze AS b
JOIN ${typed_rows} AS t USING (row_id),
LATERAL (VALUES
    ('locality', b.locality, CASE WHEN NOT has_valid_locality THEN 'no_locality' END),
    ('price_display_raw', price_display_raw, CASE
        WHEN coalesce(trim(price_display_raw, ' '), '') = '' THEN 'no_price'
        WHEN weekly_rent IS NULL THEN 'bad_price'
        WHEN weekly_rent = 0 THEN 'zero_price' END),
    ('bedrooms_raw', bedrooms_raw,
        CASE WHEN regexp_matches(bedrooms_raw, '^\d') AND bedrooms IS NULL THEN 'overflow' END),
    ('bathrooms_raw', bathrooms_raw,
        CASE WHEN regexp_matches(bathrooms_raw, '^\d') AND bathrooms IS NULL THEN 'overflow' END),
    ('parking_raw', parking_raw,
        CASE WHEN regexp_matches(parking_raw, '^\d') AND parking_spaces IS NULL THEN 'overflow' END),
    ('listed_date_raw', listed_date_raw,
        CASE WHEN regexp_matches(listed_date_raw, '^\d{4}-\d\d-\d\d') AND listed_date IS NULL
            THEN 'bad_date' END)
) AS faults (column_name, raw_value, reason)
WHERE reason IS NOT NULL
