WITH listings AS (
    SELECT row_id,
        ln(weekly_rent / median(weekly_rent) OVER (PARTITION BY state, property_type, bedrooms)) AS log_ratio
    FROM ${current_listings}
    WHERE has_valid_price
)
SELECT amenity, count(*) AS listings, exp(avg(log_ratio)) AS relative_with,
    exp(
        ((SELECT sum(log_ratio) FROM listings) - sum(log_ratio))
        / nullif((SELECT count(*) FROM listings) - count(*), 0)
    ) AS relative_without,
    exp(
        avg(log_ratio) - ((SELECT sum(log_ratio) FROM listings) - sum(log_ratio))
        / nullif((SELECT count(*) FROM listings) - count(*), 0)
    ) AS premium
FROM listings
JOIN ${amenity_normalization} USING (row_id)
GROUP BY amenity
