"""Repair jobs for values that Silver's strict rules leave empty, misparsed or misspelled.

These jobs only suggest corrections. They never modify a stored table.
"""
