"""Detect benchmark passages in training documents."""
