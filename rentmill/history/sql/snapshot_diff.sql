WITH fresh AS (
    SELECT * REPLACE (weekly_rent::DOUBLE AS weekly_rent)
    FROM ${silver_feed}
    WHERE source_url <> ''
    QUALIFY row_number() OVER (
        PARTITION BY source_url ORDER BY scraped_at DESC NULLS LAST, row_id DESC
    ) = 1
)
SELECT source_url,
    CASE WHEN o.row_id IS NULL THEN 'new' WHEN n.row_id IS NULL THEN 'gone'
        WHEN o.weekly_rent IS DISTINCT FROM n.weekly_rent THEN 'repriced'
        WHEN (o.property_type, o.locality, o.state, o.bedrooms, o.description)
            IS DISTINCT FROM (n.property_type, n.locality, n.state, n.bedrooms, n.description) THEN 'edited'
        ELSE 'same' END AS change_kind,
    o.weekly_rent AS old_rent, n.weekly_rent AS new_rent
FROM ${current_listings} AS o
FULL JOIN fresh AS n USING (source_url)
