SELECT locality, state, market_signal FROM ${gold_suburb_summary}
