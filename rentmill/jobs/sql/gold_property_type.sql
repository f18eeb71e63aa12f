WITH listings AS (
    SELECT *, {property_type: property_type, state: state} AS market
    FROM ${priced_history}
    WHERE property_type IS NOT NULL
)
SELECT property_type, state, total_listings, avg_weekly_rent, median_weekly_rent, min_weekly_rent,
    max_weekly_rent, avg_annual_rent, avg_bedrooms, avg_bathrooms, avg_parking, avg_rent_per_bedroom,
    round((100 * total_listings / sum(total_listings) OVER in_state)::DECIMAL(30, 9), 1)::DOUBLE
        AS pct_of_state_market,
    last_ingested_at,
    rank() OVER (in_state ORDER BY avg_weekly_rent DESC) AS rent_rank_in_state
FROM ${market_measures}
WINDOW in_state AS (PARTITION BY state)
