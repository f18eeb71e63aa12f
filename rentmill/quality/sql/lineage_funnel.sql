SELECT b._source_file,
    date_trunc('month', make_timestamp(epoch_us(b._ingested_at)))::DATE AS load_month,
    count(*) AS bronze_rows,
    count(*) FILTER (b._dq_warnings <> '') AS warned_rows,
    count(s.row_id) AS silver_rows,
    count(*) FILTER (has_valid_price) AS suburb_rows,
    count(s.property_type) FILTER (has_valid_price) AS type_rows,
    count(*) FILTER (has_valid_price AND s.state <> '') AS state_rows
FROM bronze_rentals AS b
LEFT JOIN ${silver_history} AS s ON b.row_id = s.row_id
GROUP BY ALL
