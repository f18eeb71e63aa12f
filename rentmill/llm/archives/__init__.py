"""Convert web crawls from the legacy ARC format to WARC, and read WARC files."""
