SELECT state, count(DISTINCT locality) AS unique_localities FROM ${priced_history} GROUP BY state
