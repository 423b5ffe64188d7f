"""Governance reports implemented as pure DataFrame transformations."""
