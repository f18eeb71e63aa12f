SELECT row_id, property_type FROM ${silver_history} WHERE property_type IS NOT NULL
