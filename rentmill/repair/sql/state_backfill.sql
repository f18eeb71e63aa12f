WITH silver AS (
    SELECT *, (state IN ('NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT')) IS TRUE AS is_voter
    FROM ${silver_history}
),
by_postcode AS (
    SELECT postcode, state, count(*) AS votes FROM silver WHERE is_voter AND postcode <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY postcode ORDER BY votes DESC, state) = 1
),
by_locality AS (
    SELECT locality, state, count(*) AS votes FROM silver WHERE is_voter GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY locality ORDER BY votes DESC, state) = 1
)
SELECT row_id, s.state, coalesce(p.state, l.state) AS filled_state,
    CASE WHEN p.votes > 0 THEN 'postcode' WHEN l.votes > 0 THEN 'locality' ELSE 'none' END AS basis,
    coalesce(p.votes, l.votes, 0) AS votes
FROM silver AS s
LEFT JOIN by_postcode AS p USING (postcode)
LEFT JOIN by_locality AS l USING (locality)
WHERE NOT is_voter
