"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture
def no_broadcasts(set_option):
    """Disable automatic broadcasts so lookups use the salted shuffle join meant for large tables."""
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def small_batches(set_option):
    """Reduce the Arrow batch size so tasks receive their rows in multiple batches."""
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
