"""Parquet tables with atomic commits, and scratch space for intermediate results."""
