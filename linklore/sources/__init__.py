"""Readers and writers: crawl tables, line-oriented text and versioned tables."""
