SELECT row_id,
    CASE WHEN regexp_full_match(coalesce(price_display_raw, ''), '[\t-\r\x1c-\x1f\x85\pZ]*')
        THEN 'WARN:price_not_empty:empty_price_display_raw' END AS warning
FROM bronze_rentals
