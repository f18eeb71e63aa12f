WITH listings AS (SELECT *, {state: state} AS market FROM ${priced_history})
SELECT state, pct_affordable_under_500 AS pct_affordable, pct_luxury_over_1200 AS pct_luxury
FROM ${market_measures}
