"""Approximate nearest neighbour search using learned partitions."""
