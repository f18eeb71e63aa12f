WITH tested AS (
    SELECT 'silver_rentals' AS table_name, * FROM (
        SELECT COLUMNS([
            '_pipeline_run_id', '_ingested_at', 'price_tier', 'property_type', 'locality',
            'has_valid_price', 'has_valid_locality'
        ])::VARCHAR
        FROM ${silver_history}
    ) UNPIVOT INCLUDE NULLS (found FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gold_suburb_summary', * FROM (
        SELECT COLUMNS([
            'locality', 'state', 'total_listings', 'avg_weekly_rent', 'market_signal',
            'rent_rank_in_state'
        ])::VARCHAR
        FROM ${gold_suburb_summary}
    ) UNPIVOT INCLUDE NULLS (found FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gold_property_type', * FROM (
        SELECT property_type, state FROM ${gold_property_type}
    ) UNPIVOT INCLUDE NULLS (found FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'gold_state_summary', * FROM (
        SELECT COLUMNS(['state', 'total_listings', 'national_rent_rank', 'pct_of_national_market'])::VARCHAR
        FROM ${gold_state_summary}
    ) UNPIVOT INCLUDE NULLS (found FOR column_name IN (COLUMNS(*)))
),
outcomes AS (
    SELECT table_name, column_name, 'not_null' AS test_name, count(*) - count(found) AS failures
    FROM tested
    GROUP BY table_name, column_name
    UNION ALL
    SELECT 'silver_rentals', 'price_tier', 'accepted_values', count(DISTINCT found)
    FROM tested
    WHERE column_name = 'price_tier'
        AND found NOT IN ('Budget', 'Mid-Range', 'Premium', 'Luxury', 'Unknown')
    UNION ALL
    SELECT 'gold_suburb_summary', 'market_signal', 'accepted_values', count(DISTINCT found)
    FROM tested
    WHERE column_name = 'market_signal' AND found NOT IN (
        'High Demand - Premium', 'High Demand - Affordable', 'Moderate Demand - Premium',
        'Moderate Demand - Affordable', 'Low Demand', 'Sparse Market'
    )
    UNION ALL
    SELECT 'gold_state_summary', 'state', 'unique', count(*) FROM (
        SELECT found FROM tested
        WHERE table_name = 'gold_state_summary' AND column_name = 'state'
        GROUP BY found HAVING count(found) > 1
    )
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM outcomes
