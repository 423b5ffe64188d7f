"""URL allowlists and blocklists backed by a Bloom filter cascade."""
