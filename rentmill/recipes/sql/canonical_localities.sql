SELECT row_id, locality FROM ${typed_history}
