"""Exact Jaccard similarity self-join on word shingles using a token-group matrix."""
