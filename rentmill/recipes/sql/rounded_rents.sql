SELECT row_id, round(weekly_rent, 2)::DOUBLE AS to_cents, round(weekly_rent, 0)::DOUBLE AS to_dollars
FROM ${silver_history}
