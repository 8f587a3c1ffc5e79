"""Tests that members are prefiltered before being joined to a large batch of requests."""

from promolens.functions.skew import prefilter


def test_prefilter_drops_unmatched_rows_when_keys_exceed_broadcast_limit(spark):
    members_df = spark.range(1_000).selectExpr("string(id) AS person")
    keys_df = spark.range(11).selectExpr("string(nullif(id, 10)) AS person")
    matched_ids = [
        row.person for row in prefilter(members_df, keys_df, max_bytes=0).collect()
    ]
    assert sorted(matched_ids) == list("0123456789")
