"""Rental market analytics beyond the three Gold tables."""
