WITH listings AS (SELECT *, {state: state} AS market FROM ${priced_history} WHERE state <> '')
SELECT state, total_listings, unique_localities, property_type_count AS property_types_available,
    avg_weekly_rent, median_weekly_rent, min_weekly_rent, max_weekly_rent, avg_annual_rent,
    pct_affordable_under_500, pct_luxury_over_1200, avg_bedrooms, avg_bathrooms,
    dominant_property_type, sample_locality, last_ingested_at,
    rank() OVER (ORDER BY avg_weekly_rent DESC) AS national_rent_rank,
    round((100 * total_listings / sum(total_listings) OVER ())::DECIMAL(30, 9), 1)::DOUBLE
        AS pct_of_national_market
FROM ${market_measures}
