-- Every Gold measure for each value of the column "market" in the relation "listings".
WITH counted AS (
    SELECT *, weekly_rent::DOUBLE AS amount,
        count(property_type) OVER (PARTITION BY market, property_type) AS type_rows
    FROM listings
),
exact AS (
    SELECT market,
        count(*) AS total_listings,
        count(DISTINCT locality) AS unique_localities,
        count(DISTINCT property_type) AS property_type_count,
        first(property_type ORDER BY type_rows DESC, property_type) AS dominant_property_type,
        max(locality) AS sample_locality,
        max(_ingested_at) AS last_ingested_at,
        min(amount) AS min_weekly_rent,
        max(amount) AS max_weekly_rent,
        CASE WHEN count(*) < 5 THEN 'Sparse Market' WHEN count(*) < 20 THEN 'Low Demand'
            ELSE if(count(*) < 50, 'Moderate', 'High') || ' Demand - '
                || if(sum(weekly_rent) < 600 * count(*), 'Affordable', 'Premium')
        END AS market_signal,
        avg(weekly_rent) AS cents_avg_weekly_rent,
        median(amount) AS cents_median_weekly_rent,
        stddev_samp(amount) AS cents_stddev_weekly_rent,
        52 * avg(weekly_rent) AS cents_avg_annual_rent,
        favg(amount / bedrooms) FILTER (bedrooms > 0) AS cents_avg_rent_per_bedroom,
        avg(bedrooms) AS tenths_avg_bedrooms,
        avg(bathrooms) AS tenths_avg_bathrooms,
        avg(parking_spaces) AS tenths_avg_parking,
        100 * avg((price_tier = 'Budget')::INT) AS tenths_pct_budget,
        100 * avg((price_tier = 'Mid-Range')::INT) AS tenths_pct_mid_range,
        100 * avg((price_tier = 'Premium')::INT) AS tenths_pct_premium,
        100 * avg((price_tier = 'Luxury')::INT) AS tenths_pct_luxury,
        100 * avg((amount < 500)::INT) AS tenths_pct_affordable_under_500,
        100 * avg((amount > 1200)::INT) AS tenths_pct_luxury_over_1200
    FROM counted
    GROUP BY market
)
SELECT unnest(market),
    COLUMNS(lambda name: NOT regexp_matches(name, '^(market$|cents_|tenths_)')),
    round(COLUMNS('^cents_(.*)')::DECIMAL(30, 9), 2)::DOUBLE AS '\1',
    round(COLUMNS('^tenths_(.*)')::DECIMAL(30, 9), 1)::DOUBLE AS '\1'
FROM exact
