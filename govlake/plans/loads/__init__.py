"""Load strategies for stored tables."""
