"""Readers for the admin feeds and for raw API responses."""
