SELECT locality, state, count(*) AS listings,
    avg((weekly_rent < 500)::INT) AS share_under_500,
    avg((weekly_rent < benchmark)::INT) AS share_below_benchmark,
    median(weekly_rent / benchmark) AS relative_rent
FROM (
    SELECT *, median(weekly_rent) OVER (PARTITION BY state, bedrooms) AS benchmark
    FROM ${current_listings}
    WHERE has_valid_price
)
GROUP BY locality, state
