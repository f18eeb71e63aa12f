"""Data quality: rules applied during ingestion, tests on stored tables, and input audits."""
