SELECT state, market_day, count(*) AS active_listings,
    count(*) FILTER (market_day = first_day) AS started,
    count(*) FILTER (market_day = last_day) AS ended
FROM (SELECT *, first_day + unnest(range(days_listed))::INT AS market_day FROM ${days_on_market})
GROUP BY state, market_day
