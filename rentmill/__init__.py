"""Rental-market analytics on Spark: raw listing files to Bronze, Silver and Gold tables."""

__version__ = "0.1.0"
