SELECT * FROM bronze_rentals
