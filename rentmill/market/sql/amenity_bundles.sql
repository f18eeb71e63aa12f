WITH RECURSIVE offers AS (
    SELECT row_id, amenity, count(DISTINCT row_id) OVER () AS n,
        count(*) OVER (PARTITION BY amenity) / n AS own_share
    FROM ${amenity_normalization}
    SEMI JOIN ${current_listings} USING (row_id)
),
bundles AS (
    SELECT row_id, n, [amenity] AS members, own_share AS by_chance FROM offers
    UNION ALL
    SELECT b.row_id, b.n, list_append(members, amenity), by_chance * own_share
    FROM bundles AS b
    JOIN offers AS o ON o.row_id = b.row_id AND amenity > members[-1]
    WHERE len(members) < 4
)
SELECT array_to_string(members, ',') AS bundle, len(members)::INT AS bundle_size,
    count(*) AS listings, count(*) / max(n) / max(by_chance) AS lift
FROM bundles
WHERE len(members) > 1
GROUP BY members
HAVING 100 * count(*) >= max(n)
