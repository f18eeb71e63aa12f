WITH silver AS ${silver_history}
SELECT * FROM ${suburb_table}
