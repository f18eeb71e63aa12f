"""Entity resolution for dwellings listed under multiple URLs."""
