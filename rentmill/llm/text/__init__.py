"""Word splitting, shingling and statistics for text batches, computed on raw bytes with NumPy."""
