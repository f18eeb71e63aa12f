SELECT locality, state, avg_annual_rent FROM ${gold_suburb_summary}
