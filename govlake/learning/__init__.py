"""Models trained on run and usage history."""
