SELECT row_id, price_tier FROM ${typed_history}
