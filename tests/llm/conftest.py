import pytest


@pytest.fixture(autouse=True)
def few_partitions(sql_settings):
    sql_settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def no_broadcasts(monkeypatch, sql_settings):
    """Disable broadcast joins to exercise the shuffle joins used for large corpora."""
    monkeypatch.setattr("promolens.llm.joins.MAX_BROADCAST_BYTES", -1)
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
