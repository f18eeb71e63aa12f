WITH listings AS (SELECT *, {property_type: property_type, state: state} AS market FROM ${priced_history})
SELECT property_type, state, avg_rent_per_bedroom FROM ${market_measures}
