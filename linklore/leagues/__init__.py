"""Analyses of leagues: user-defined sets of pages that are compared with each other.

``league`` is a single-column list of one league's members. ``members`` holds the memberships of
multiple leagues as ``(league_id, page_id)`` rows.
"""
