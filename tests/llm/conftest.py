import pytest

from tallyhouse.operators import skew


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Simulate large tables by disabling broadcast joins and lowering the threshold for salting hot keys."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(skew, "HOT_ROWS", 5)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
