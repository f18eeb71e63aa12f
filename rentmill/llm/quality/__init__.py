"""Document quality classification based on per-text statistics."""
