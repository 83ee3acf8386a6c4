"""Fixtures for the corpus operators."""

import pytest

from siftwell.llm import stored


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-corpus query plans: disable size-based broadcasts and salt keys that have only a few rows."""
    monkeypatch.setattr(stored, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(stored, "MAX_BROADCAST_BYTES_TO_TEXTS", -1)
    monkeypatch.setattr(stored, "MIN_PART_ROWS", 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
