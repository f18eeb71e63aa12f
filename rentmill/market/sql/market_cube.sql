SELECT grouping(state) = 0 AS by_state, grouping(property_type) = 0 AS by_type,
    grouping(bedrooms) = 0 AS by_bedrooms, state, property_type, bedrooms,
    count(*) AS listings, count(DISTINCT locality) AS unique_localities,
    avg(weekly_rent) AS avg_weekly_rent,
    quantile_cont(rent, 0.25) AS p25_weekly_rent,
    quantile_cont(rent, 0.5) AS median_weekly_rent,
    quantile_cont(rent, 0.75) AS p75_weekly_rent
FROM ${priced_history}
GROUP BY CUBE (state, property_type, bedrooms)
