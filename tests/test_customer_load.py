"""Tests that hot key detection reads only the customer column of the event log."""

from promolens.plans.campaign import Campaign


def test_hot_key_detection_does_not_read_payloads(spark):
    log = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 'till', string(id % 500)) AS person",
        "'transaction' AS event",
        "id AS time",
        "map('amount', if(id < 0, '1', raise_error('A payload was read.'))) AS value",
    )
    key_load = Campaign(spark, lambda name: log).load
    assert [df.count() for df in key_load.split(log)] == [2_000, 1_000]
