"""Link dump ingestion, and link analyses that run in a fixed number of passes.

Unless documented otherwise, every occurrence of a link is counted, including duplicates and self-links.
"""
