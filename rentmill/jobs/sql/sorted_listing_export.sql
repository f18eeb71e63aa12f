SELECT row_id,
    row_number() OVER (ORDER BY state NULLS LAST, weekly_rent DESC NULLS FIRST, row_id) AS sort_position,
    state, locality, weekly_rent::DOUBLE AS weekly_rent
FROM ${silver_history}
