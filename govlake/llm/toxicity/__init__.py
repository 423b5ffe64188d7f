"""Toxicity scores from a factorization machine over hashed terms."""
