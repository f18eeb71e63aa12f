SELECT row_id, bedrooms, bathrooms, parking_spaces AS parking FROM ${typed_history}
