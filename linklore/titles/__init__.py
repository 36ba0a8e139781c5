"""Analyses of page titles and their words.

The ``titles`` input holds the raw title in ``line``. Page-level analyses also need a unique ``page_id``.
"""
