SELECT row_id, property_type FROM ${typed_history}
