"""Main text extraction and site template removal for web pages."""
