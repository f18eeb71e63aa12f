SELECT row_id, state FROM ${typed_history}
