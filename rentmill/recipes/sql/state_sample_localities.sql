SELECT state, max(locality) AS sample_locality FROM ${priced_history} GROUP BY state
