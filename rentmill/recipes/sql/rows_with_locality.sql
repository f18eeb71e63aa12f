SELECT row_id, locality, state FROM bronze_rentals WHERE trim(locality, ' ') <> ''
