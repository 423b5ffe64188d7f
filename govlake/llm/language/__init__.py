"""Hierarchical language identification: predict the family, then the language within it."""
