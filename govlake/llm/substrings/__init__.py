"""Exact substring deduplication: remove long repeated byte strings using suffix arrays."""
