SELECT locality, state, count(*) AS listings FROM ${priced_history} GROUP BY ALL
