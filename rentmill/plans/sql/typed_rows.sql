-- Every row of the relation "bronze", typed by Silver's rules.
SELECT * EXCLUDE (
        price_display_raw, property_type, locality, state, postcode, bedrooms_raw, bathrooms_raw,
        parking_raw, amenities_raw, description_raw, listed_date_raw, agency_name, source_url
    ),
    CASE WHEN regexp_full_match(trim(price_display_raw, ' '), '[0-9]+(\.[0-9]+)?')
        THEN TRY_CAST(trim(price_display_raw, ' ') AS DECIMAL(18, 6)) END AS weekly_rent,
    coalesce(
        ['Budget', 'Mid-Range', 'Premium', 'Luxury'][
            1 + (weekly_rent >= 400)::INT + (weekly_rent >= 700)::INT + (weekly_rent >= 1200)::INT
        ],
        'Unknown'
    ) AS price_tier,
    lower(trim(b.property_type, ' ')) AS property_type,
    array_to_string([
        upper(run[1]) || run[2:]
        FOR run IN regexp_extract_all(lower(trim(b.locality, ' ')), '[\pL\p{Nd}]+|[^\pL\p{Nd}]')
    ], '') AS locality,
    upper(trim(b.state, ' ')) AS state,
    trim(b.postcode, ' ') AS postcode,
    trim(b.agency_name, ' ') AS agency_name,
    trim(amenities_raw, ' ') AS amenities,
    trim(description_raw, ' ') AS description,
    trim(b.source_url, ' ') AS source_url,
    TRY_CAST(regexp_replace(bedrooms_raw, '(?s)^\D.*|\D', '', 'g') AS INT) AS bedrooms,
    TRY_CAST(regexp_replace(bathrooms_raw, '(?s)^\D.*|\D', '', 'g') AS INT) AS bathrooms,
    TRY_CAST(regexp_replace(parking_raw, '(?s)^\D.*|\D', '', 'g') AS INT) AS parking_spaces,
    CASE WHEN regexp_matches(listed_date_raw, '^\d{4}-\d\d-\d\d($|[T \t-\r])')
            AND listed_date_raw NOT LIKE '0000%'
        THEN TRY_CAST(listed_date_raw[:10] AS DATE) END AS listed_date,
    (weekly_rent > 0) IS TRUE AS has_valid_price,
    (trim(b.locality, ' ') <> '') IS TRUE AS has_valid_locality,
    regexp_matches(bedrooms_raw, '^\d') IS TRUE AS has_valid_bedrooms
FROM bronze AS b
