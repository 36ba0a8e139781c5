"""Approximate aggregations using fixed-size, mergeable sketches."""
