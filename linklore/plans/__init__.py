"""Physical plan helpers: scratch space, lineage truncation, size checks and skew handling."""
