SELECT state, price_tier, count(*) AS listings FROM ${silver_history} GROUP BY ALL
