SELECT row_id, weekly_rent::DOUBLE AS price_display FROM ${typed_history}
