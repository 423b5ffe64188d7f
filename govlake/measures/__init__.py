"""Report measures and their evaluation over the star schema."""
