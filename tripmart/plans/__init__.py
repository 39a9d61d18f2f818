"""Jobs that chain operators and write layer tables."""
