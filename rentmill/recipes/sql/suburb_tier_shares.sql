SELECT locality, state, pct_budget, pct_mid_range, pct_premium, pct_luxury FROM ${gold_suburb_summary}
