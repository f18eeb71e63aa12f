WITH RECURSIVE sightings AS (
    SELECT DISTINCT source_url, locality, state, description FROM ${silver_history} WHERE source_url <> ''
),
links AS (
    SELECT DISTINCT a.source_url AS one, b.source_url AS other
    FROM sightings AS a
    JOIN sightings AS b USING (locality, state, description)
    WHERE length(description) >= 100
),
reachable AS (
    SELECT DISTINCT source_url, source_url AS reached FROM sightings
    UNION
    SELECT source_url, other FROM reachable JOIN links ON one = reached
)
SELECT source_url, min(reached) AS group_url, count(*) AS group_size
FROM reachable
GROUP BY source_url
