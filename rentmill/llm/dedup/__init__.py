"""Near-duplicate detection using an exact Jaccard self-join over word shingles."""
