-- Every stored Bronze row typed by Silver's rules, also those that Silver drops.
WITH bronze AS (SELECT * FROM bronze_rentals)
SELECT * FROM ${typed_rows}
