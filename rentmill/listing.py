"""Column names and reference values for the rental domain."""

# Maps each Bronze listing column to its source field in the feed.
FEED_FIELDS = {
    "price_display_raw": "price_display",
    "property_type": "property_type",
    "locality": "locality",
    "state": "state",
    "postcode": "postcode",
    "bedrooms_raw": "bedrooms",
    "bathrooms_raw": "bathrooms",
    "parking_raw": "parking",
    "amenities_raw": "amenities",
    "description_raw": "description",
    "listed_date_raw": "listed_date",
    "agency_name": "agency_name",
    "source_url": "url",
}
LISTING_COLUMNS = tuple(FEED_FIELDS)
AUDIT_COLUMNS = ("_ingested_at", "_source_file", "_pipeline_run_id", "_dq_warnings")

# Australian state and territory codes.
STATES = ("NSW", "VIC", "QLD", "WA", "SA", "TAS", "ACT", "NT")

# Locality names are not unique across states, so the suburb key needs both columns.
SUBURB = ("locality", "state")

# Market segment key: comparable dwellings share a suburb, property type and bedroom count.
SEGMENT = (*SUBURB, "property_type", "bedrooms")
