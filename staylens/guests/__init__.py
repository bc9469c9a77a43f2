"""Guest analytics: travel patterns, distinct counts, sessions and guest overlap between hotels."""
