SELECT state, count(*) AS listings,
    round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(30, 9), 1)::DOUBLE AS pct_of_market
FROM ${priced_history}
GROUP BY state
