"""Lazy transformations that build each layer from the last. ``rentmill.jobs`` writes the output."""
