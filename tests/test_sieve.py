"""Tests for Bloom filtering a large table by customer without shuffling it."""

from promolens.functions.skew import apply_bloom_filter


def test_bloom_filter_keeps_all_rows_per_key_with_no_false_negatives(spark):
    facts = spark.range(6_000).selectExpr("string(id % 2000) AS person")
    keys_df = spark.range(100).selectExpr("string(id) AS person")
    counts = dict(
        apply_bloom_filter(facts, keys_df, words=16).groupBy("person").count().collect()
    )
    assert counts.keys() >= {str(i) for i in range(100)}
    assert set(counts.values()) == {3}
    assert len(counts) < 400
    assert apply_bloom_filter(
        facts, keys_df, "left_anti", 16
    ).count() == 6_000 - 3 * len(counts)
