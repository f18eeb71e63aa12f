WITH listings AS (SELECT *, {locality: locality, state: state} AS market FROM ${priced_history})
SELECT locality, state, avg_weekly_rent, avg_bedrooms, avg_bathrooms, avg_parking AS avg_parking_spaces
FROM ${market_measures}
