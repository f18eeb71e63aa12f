SELECT record_id AS row_id, price_display AS price_display_raw, property_type, locality, state,
    postcode, bedrooms AS bedrooms_raw, bathrooms AS bathrooms_raw, parking AS parking_raw,
    amenities AS amenities_raw, description AS description_raw, listed_date AS listed_date_raw,
    agency_name, url AS source_url
FROM listing_feed
