-- Rents are taken in millionths, in which quartiles and fences are exact doubles.
WITH fenced AS (
    SELECT row_id, rent, (weekly_rent::DECIMAL(30, 6) * 1000000)::DOUBLE AS units,
        count(*) OVER peer_group AS peers,
        quantile_cont(units, 0.25) OVER peer_group AS q1,
        quantile_cont(units, 0.75) OVER peer_group AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM ${priced_history}
    WINDOW peer_group AS (PARTITION BY locality, state, bedrooms)
)
SELECT row_id, rent AS weekly_rent, peers, low / 1e6 AS lower_fence, high / 1e6 AS upper_fence,
    if(units < low, 'low', 'high') AS direction
FROM fenced
WHERE peers >= 10 AND units NOT BETWEEN low AND high
