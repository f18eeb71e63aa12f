-- The suburb table over the relation "silver".
WITH listings AS (SELECT *, {locality: locality, state: state} AS market FROM silver WHERE has_valid_price)
SELECT locality, locality AS suburb, state, total_listings, avg_weekly_rent, median_weekly_rent,
    min_weekly_rent, max_weekly_rent, stddev_weekly_rent, avg_annual_rent, property_type_count,
    dominant_property_type, avg_bedrooms, avg_bathrooms, pct_budget, pct_mid_range, pct_premium,
    pct_luxury, market_signal, last_ingested_at,
    rank() OVER dearest_first AS rent_rank_in_state
FROM ${market_measures}
WINDOW dearest_first AS (PARTITION BY state ORDER BY avg_weekly_rent DESC)
