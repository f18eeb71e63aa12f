SELECT property_type, state, count(*) AS listings,
    round((100 * count(*) / sum(count(*)) OVER in_state)::DECIMAL(30, 9), 1)::DOUBLE AS pct_of_state
FROM ${priced_history}
GROUP BY property_type, state
WINDOW in_state AS (PARTITION BY state)
