SELECT count(*) - count(locality) AS null_rows, null_rows / nullif(count(*), 0) AS null_rate,
    if(5 * null_rows > count(*), 'warn', 'pass') AS status
FROM bronze_rentals
