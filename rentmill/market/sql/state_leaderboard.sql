SELECT state, avg_weekly_rent, total_listings, national_rent_rank FROM ${gold_state_summary}
