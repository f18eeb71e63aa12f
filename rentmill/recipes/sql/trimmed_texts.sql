SELECT row_id, postcode, agency_name, amenities, description, source_url FROM ${typed_history}
