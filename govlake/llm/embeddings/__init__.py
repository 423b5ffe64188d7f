"""Near-duplicate detection for embeddings using a product-quantized inverted index (IVF-PQ)."""
