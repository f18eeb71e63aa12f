WITH monthly AS (
    SELECT state, property_type, date_trunc('month', listed_date)::DATE AS listed_month,
        count(*) AS listings, median(weekly_rent) AS median_weekly_rent
    FROM ${current_listings}
    WHERE has_valid_price AND listed_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, m.median_weekly_rent / p.median_weekly_rent AS ratio_to_previous
FROM monthly AS m
LEFT JOIN monthly AS p ON p.state IS NOT DISTINCT FROM m.state
    AND p.property_type IS NOT DISTINCT FROM m.property_type
    AND p.listed_month + INTERVAL 1 MONTH = m.listed_month
