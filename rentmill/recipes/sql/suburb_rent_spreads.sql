SELECT locality, state, stddev_weekly_rent FROM ${gold_suburb_summary}
