WITH spellings AS (
    SELECT state, postcode, locality, count(*) AS listings
    FROM ${silver_history}
    WHERE state <> '' AND postcode <> ''
    GROUP BY ALL
)
SELECT state, postcode, a.locality, b.locality AS repaired_locality, a.listings,
    b.listings AS repaired_listings
FROM spellings AS a
JOIN spellings AS b USING (state, postcode)
-- DuckDB's levenshtein counts bytes, so the one edit is sought at each code point.
WHERE b.listings > a.listings AND list_bool_or([
    left(a.locality, i) = left(b.locality, i) AND (
        substr(a.locality, i + 2) IN (substr(b.locality, i + 1), substr(b.locality, i + 2))
        OR substr(a.locality, i + 1) = substr(b.locality, i + 2)
    )
    FOR i IN range(length(a.locality) + 1)
])
QUALIFY row_number() OVER (PARTITION BY state, postcode, a.locality ORDER BY b.listings DESC, b.locality) = 1
