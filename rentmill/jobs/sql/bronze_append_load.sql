SELECT * FROM bronze_rentals
UNION ALL BY NAME
SELECT * FROM ${bronze_full_refresh}
