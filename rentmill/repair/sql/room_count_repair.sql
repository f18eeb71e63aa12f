WITH bronze AS (SELECT * FROM bronze_rentals),
stripped AS (
    SELECT row_id, regexp_replace(
        COLUMNS('rooms_raw|parking_raw'), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    )
    FROM bronze
),
repaired AS (
    SELECT row_id,
        if(lower(bedrooms_raw) = 'studio', 0, TRY_CAST(regexp_extract(bedrooms_raw, '^\d+') AS INT)) AS bedrooms,
        TRY_CAST(regexp_extract(bathrooms_raw, '^\d+') AS INT) AS bathrooms,
        TRY_CAST(regexp_extract(parking_raw, '^\d+') AS INT) AS parking_spaces
    FROM stripped
)
SELECT r.*, r.bedrooms IS DISTINCT FROM t.bedrooms OR r.bathrooms IS DISTINCT FROM t.bathrooms
    OR r.parking_spaces IS DISTINCT FROM t.parking_spaces AS differs
FROM repaired AS r
JOIN ${typed_rows} AS t USING (row_id)
