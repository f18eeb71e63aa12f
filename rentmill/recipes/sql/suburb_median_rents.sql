SELECT locality, state, median_weekly_rent FROM ${gold_suburb_summary}
