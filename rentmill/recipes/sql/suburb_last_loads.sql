SELECT locality, state, last_ingested_at FROM ${gold_suburb_summary}
