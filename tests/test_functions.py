import random

import numpy as np
import pytest

from promolens.functions import quantiles
from promolens.functions.expressions import json_literal, period_index, string_literal
from promolens.functions.quantiles import exact_quantile
from promolens.functions.skew import (
    anti_join,
    join_group_summary,
    repeat_rows,
    salted_left_join,
    semi_join,
)
from tests.campaigns import make_dataframe
from tests.comparisons import assert_same_rows

_RNG = random.Random(8)
COLUMNS = {
    "distinct": [_RNG.lognormvariate(0, 2) - 3 for _ in range(30_000)],
    "mostly_zero": [0.0] * 9_000 + [round(_RNG.uniform(1, 9), 1) for _ in range(1_001)],
    "two_values": [1.1] * 900 + [2.2] * 100,
    "constant": [0.1] * 500,
    "single": [4.0],
}


@pytest.mark.parametrize("name", COLUMNS)
@pytest.mark.parametrize("quantile", [0.0, 0.9, 1.0])
def test_exact_quantile_matches_numpy_with_low_candidate_limit(spark, name, quantile):
    df = make_dataframe(
        spark, [(value,) for value in [*COLUMNS[name], None]], "x DOUBLE"
    )
    actual = exact_quantile(df, "x", quantile, max_candidates=10)
    assert actual == pytest.approx(np.quantile(COLUMNS[name], quantile), rel=1e-12)


def test_quantile_is_exact_when_outside_sketch_bounds(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_SKETCH_MARGIN", 0)
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 20)
    values = COLUMNS["distinct"][:200]
    df = make_dataframe(spark, [(value,) for value in values], "x DOUBLE")
    actual = exact_quantile(df, "x", 0.6, max_candidates=150)
    assert actual == pytest.approx(np.quantile(values, 0.6), rel=1e-12)


def test_quantile_between_equal_values_has_no_rounding_error(spark):
    df = make_dataframe(spark, [(0.1,)] * 8, "x DOUBLE")
    assert exact_quantile(df, "x", 0.9) == 0.1
    assert exact_quantile(df.filter("false"), "x", 0.9) is None


def test_quantile_at_integer_rank_is_not_interpolated(spark):
    df = spark.range(101).selectExpr("if(id > 7, 1e9, id) AS x")
    assert exact_quantile(df, "x", 0.07) == 7


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    counts_df = make_dataframe(
        spark, [("none", 0), ("one", 1), ("many", 1003)], "name STRING, n BIGINT"
    )
    repeated_df = repeat_rows(counts_df, "n", rows_per_slice=10)
    expected = [("one", 1, 0)] + [("many", 1003, i) for i in range(1003)]
    assert_same_rows(repeated_df, expected)
    assert repeated_df.selectExpr("spark_partition_id()").distinct().count() > 4


@pytest.fixture
def skewed_facts(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END"
    return spark.range(9_000).selectExpr("id", f"{key_expr} AS person")


def test_salted_join_matches_left_join_and_balances_partitions(
    spark, skewed_facts, sql_settings
):
    sql_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    people = [("hot", -1), ("absent", -2), *[(str(i), i) for i in range(250)]]
    dimension_df = make_dataframe(spark, people, "person STRING, detail INT")
    joined_df = salted_left_join(
        skewed_facts, dimension_df, "person", "id", rows_per_slice=50
    )
    assert_same_rows(joined_df, skewed_facts.join(dimension_df, "person", "left"))
    sizes_df = (
        joined_df.selectExpr("spark_partition_id() AS part").groupBy("part").count()
    )
    assert sizes_df.selectExpr("max(count)").first()[0] < 2_000


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_semi_join_with_and_without_broadcast(spark, skewed_facts, broadcast_limit):
    keys_df = make_dataframe(
        spark, [("hot",), ("hot",), ("7",), (None,)], "person STRING"
    )
    matched_df = semi_join(skewed_facts, keys_df, "id", broadcast_limit)
    assert_same_rows(matched_df, skewed_facts.filter("person IN ('hot', '7')"))


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_anti_join_with_and_without_broadcast(spark, skewed_facts, broadcast_limit):
    keys_df = make_dataframe(
        spark, [("hot",), ("hot",), ("7",), (None,)], "person STRING"
    )
    unmatched_df = anti_join(skewed_facts, keys_df, "id", broadcast_limit)
    assert_same_rows(
        unmatched_df,
        skewed_facts.filter("person IS NULL OR person NOT IN ('hot', '7')"),
    )


@pytest.mark.parametrize("max_groups", [3, 1000])
def test_join_group_summary_matches_inner_join(skewed_facts, max_groups):
    means_df = skewed_facts.groupBy("person").avg("id").toDF("person", "mean")
    joined_df = join_group_summary(skewed_facts, means_df, ["person"], max_groups)
    assert_same_rows(joined_df, skewed_facts.join(means_df, "person"), tolerance=0)


def test_period_index_rounds_down_for_negative_hours(spark):
    days = spark.range(-49, 50).selectExpr("id", period_index("id", 24)).collect()
    assert all(day == hour // 24 for hour, day in days)


def test_literals_preserve_special_characters_and_float_precision(spark):
    text = 'it\'s \\ "é" ${x}\n'
    numbers = [0.1 + 0.2, -1e-300]
    df = spark.range(1).selectExpr(
        string_literal(text), json_literal(numbers, "ARRAY<DOUBLE>")
    )
    assert tuple(df.first()) == (text, numbers)
