WITH rents AS (
    SELECT state, rent, true AS is_old FROM ${priced_history}
    UNION ALL
    SELECT state, weekly_rent::DOUBLE, false FROM ${silver_feed} WHERE has_valid_price
),
shares AS (
    SELECT *,
        count(*) FILTER (is_old) OVER cheaper / nullif(count(*) FILTER (is_old) OVER whole, 0) AS old_share,
        count(*) FILTER (NOT is_old) OVER cheaper / nullif(count(*) FILTER (NOT is_old) OVER whole, 0) AS new_share
    FROM rents
    WINDOW whole AS (PARTITION BY state), cheaper AS (PARTITION BY state ORDER BY rent)
)
SELECT state, count(*) FILTER (is_old) AS history_rows, count(*) FILTER (NOT is_old) AS batch_rows,
    median(rent) FILTER (is_old) AS history_median, median(rent) FILTER (NOT is_old) AS batch_median,
    max(abs(old_share - new_share)) AS max_share_gap
FROM shares
GROUP BY state
