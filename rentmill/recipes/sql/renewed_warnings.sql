SELECT row_id, concat_ws('|', l.warning, p.warning) AS _dq_warnings
FROM ${locality_warnings} AS l
JOIN ${price_warnings} AS p USING (row_id)
