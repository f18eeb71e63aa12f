SELECT row_id, has_valid_price, has_valid_locality, has_valid_bedrooms FROM ${typed_history}
