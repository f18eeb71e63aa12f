SELECT row_id, CASE WHEN locality IS NULL THEN 'WARN:not_null_locality:null_locality' END AS warning
FROM bronze_rentals
