SELECT row_id, listed_date FROM ${typed_history}
