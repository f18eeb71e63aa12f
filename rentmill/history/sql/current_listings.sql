SELECT source_url, row_id, _ingested_at,
    min(_ingested_at) OVER address AS first_seen_at,
    count(*) OVER address AS sightings,
    weekly_rent::DOUBLE AS weekly_rent, price_tier, property_type, locality, state, postcode,
    agency_name, amenities, description, bedrooms, bathrooms, parking_spaces, listed_date,
    has_valid_price
FROM ${silver_history}
WHERE source_url <> ''
WINDOW address AS (PARTITION BY source_url)
QUALIFY row_number() OVER (address ORDER BY _ingested_at DESC, row_id DESC) = 1
