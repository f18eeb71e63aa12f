SELECT _pipeline_run_id, count(*) - count(locality) AS null_localities,
    null_localities / count(*) AS null_rate,
    if(5 * null_localities > count(*), 'warn', 'pass') AS status
FROM bronze_rentals
GROUP BY _pipeline_run_id
