SELECT source_url, row_id AS record_id, scraped_at, weekly_rent::DOUBLE AS weekly_rent, price_tier,
    property_type, locality, state, bedrooms
FROM ${silver_feed}
WHERE source_url <> ''
QUALIFY row_number() OVER (PARTITION BY source_url ORDER BY scraped_at DESC NULLS LAST, row_id DESC) = 1
