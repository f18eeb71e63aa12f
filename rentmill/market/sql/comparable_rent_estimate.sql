WITH listings AS (
    SELECT * FROM ${current_listings}
    WHERE has_valid_price AND COLUMNS(['listed_date', 'state', 'property_type', 'bedrooms']) IS NOT NULL
),
pairs AS (
    SELECT l.source_url, l.weekly_rent, c.source_url AS other_url, c.weekly_rent AS other_rent,
        row_number() OVER (PARTITION BY l.source_url ORDER BY c.listed_date DESC, c.row_id DESC) AS place
    FROM listings AS l
    LEFT JOIN listings AS c ON c.locality = l.locality AND c.state = l.state
        AND c.property_type = l.property_type AND c.bedrooms = l.bedrooms
        AND c.listed_date BETWEEN l.listed_date - 180 AND l.listed_date - 1
)
SELECT source_url, weekly_rent, count(other_url)::INT AS comparables,
    median(other_rent) AS comparable_rent, first(other_url ORDER BY place) AS latest_comparable_url
FROM pairs
WHERE place <= 5
GROUP BY source_url, weekly_rent
