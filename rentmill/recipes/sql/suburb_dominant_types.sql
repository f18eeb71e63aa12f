SELECT locality, state, dominant_property_type FROM ${gold_suburb_summary}
