"""Fixtures for the corpus operators."""

import pytest

from cardsieve.operators import skew
from tests.settings import session_setting


@pytest.fixture
def nothing_is_broadcast(spark, monkeypatch):
    """Simulate a large corpus by forcing shuffle joins and salting every key with 20 rows."""
    monkeypatch.setattr(skew, "measure_bytes", lambda _: skew.BROADCAST_LIMIT_BYTES + 1)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
