WITH shares AS (
    SELECT locality, state, upper(agency_name) AS agency, count(*) AS listings,
        count(*) / sum(count(*)) OVER (PARTITION BY locality, state) AS market_share
    FROM ${current_listings}
    WHERE agency_name <> ''
    GROUP BY 1, 2, 3
)
SELECT *, rank() OVER (suburb ORDER BY listings DESC) AS share_rank,
    sum(market_share * market_share) OVER suburb AS concentration
FROM shares
WINDOW suburb AS (PARTITION BY locality, state)
