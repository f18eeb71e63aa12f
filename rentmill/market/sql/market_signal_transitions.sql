WITH listings AS (
    SELECT *, {locality: locality, state: state, quarter_start: date_trunc('quarter', load_day)::DATE} AS market
    FROM ${priced_history}
),
quarterly AS (
    SELECT locality, state, quarter_start, total_listings, avg_weekly_rent, market_signal,
        rank() OVER (PARTITION BY state, quarter_start ORDER BY avg_weekly_rent DESC) AS rent_rank_in_state
    FROM ${market_measures}
)
SELECT q.*, p.market_signal AS previous_signal, p.rent_rank_in_state AS previous_rank
FROM quarterly AS q
LEFT JOIN quarterly AS p ON p.locality = q.locality AND p.state IS NOT DISTINCT FROM q.state
    AND p.quarter_start + INTERVAL 3 MONTH = q.quarter_start
