"""Batch jobs that read and write directories of text files."""
