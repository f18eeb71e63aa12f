SELECT locality, state, total_listings, avg_weekly_rent, rent_rank_in_state FROM ${gold_suburb_summary}
