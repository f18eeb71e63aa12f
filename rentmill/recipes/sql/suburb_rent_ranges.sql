SELECT locality, state, min_weekly_rent, max_weekly_rent FROM ${gold_suburb_summary}
