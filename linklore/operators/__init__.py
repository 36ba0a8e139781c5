"""Reusable DataFrame operators for building jobs and analyses."""
