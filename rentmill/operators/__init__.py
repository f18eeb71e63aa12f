"""Generic DataFrame transformations with no rental-specific logic."""
