"""Pack tokenised documents into training sequences of related texts."""
