"""Statistical and machine learning models of rents, listings and suburbs."""
