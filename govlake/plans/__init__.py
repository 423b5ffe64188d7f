"""Table catalog, load strategies and daily batch orchestration."""
