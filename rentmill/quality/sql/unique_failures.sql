SELECT source_url, count(*) AS n_records, count(DISTINCT _pipeline_run_id) AS n_runs
FROM ${silver_history}
GROUP BY source_url
HAVING count(source_url) > 1
