WITH listings AS (
    SELECT price_tier, description, count(*) OVER () AS all_listings,
        count(*) OVER (PARTITION BY price_tier) AS tier_listings
    FROM ${current_listings}
    WHERE has_valid_price
),
counts AS (
    SELECT price_tier, term, all_listings, tier_listings, count(*) AS with_term,
        sum(count(*)) OVER (PARTITION BY term) AS overall
    FROM (SELECT *, unnest(list_distinct(regexp_extract_all(lower(description), '\pL+'))) AS term FROM listings)
    GROUP BY 1, 2, 3, 4
)
SELECT price_tier,
    row_number() OVER (PARTITION BY price_tier ORDER BY with_term / overall DESC, with_term DESC, term)::INT AS place,
    term, with_term AS listings, (with_term / tier_listings) / (overall / all_listings) AS lift
FROM counts
WHERE overall >= 20
QUALIFY place <= 20
