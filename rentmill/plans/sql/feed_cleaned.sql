-- The feed as Bronze rows, still with its dataset and times.
WITH present AS (
    SELECT row_id, dataset, scraped_at, received_at,
        regexp_replace(COLUMNS(* EXCLUDE (row_id, dataset, scraped_at, received_at)), '<[^>]*>', '', 'g')
    FROM ${feed_present}
)
SELECT * FROM ${stripped_and_flagged}
