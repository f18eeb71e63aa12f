"""Listing history. Bronze has one row per observation; ``source_url`` identifies a listing."""
