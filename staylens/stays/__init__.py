"""Stay classification, weather enrichment and per-hotel stay state over two years."""
