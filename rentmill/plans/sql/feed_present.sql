-- The feed under Bronze names, with missing-value tokens as null.
SELECT row_id, dataset, scraped_at, received_at,
    CASE WHEN NOT list_contains(tokens, COLUMNS(* EXCLUDE (row_id, dataset, scraped_at, received_at, tokens)))
        THEN COLUMNS(* EXCLUDE (row_id, dataset, scraped_at, received_at, tokens)) END
FROM (
    SELECT record_id AS row_id, dataset, scraped_at, received_at,
        (SELECT list(token) FROM ${null_token_list}) AS tokens,
        price_display AS price_display_raw, property_type, locality, state, postcode,
        bedrooms AS bedrooms_raw, bathrooms AS bathrooms_raw, parking AS parking_raw,
        amenities AS amenities_raw, description AS description_raw,
        listed_date AS listed_date_raw, agency_name, url AS source_url
    FROM listing_feed
)
