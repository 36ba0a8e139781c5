"""Shared fixtures for the corpus tests."""

import os

import pytest


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Return the path to a sample with enough labels to measure held-out accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
