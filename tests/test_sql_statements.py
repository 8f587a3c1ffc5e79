"""Tests that compare exact queries with independent reference SQL run in DuckDB."""

import duckdb
import pytest

from promolens.functions import skew
from promolens.operators import catalogue
from promolens.queries import sql
from promolens.queries.directory import all_queries
from promolens.sources.schemas import INPUTS
from tests.comparisons import assert_same_rows, to_pandas
from tests.shapes import assert_schema_and_key

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in sql.names() if name in QUERIES]
ROW_LEVEL_QUERIES = [
    "offer_funnel",
    "receipt_features",
    "organic_purchases",
    "customer_features",
]
CROSS_JOIN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _create_database(input_dir):
    connection = duckdb.connect()
    for table in INPUTS:
        connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
    return connection


def _assert_matches(spark, input_dir, name):
    result = QUERIES[name](spark, input_dir)
    with _create_database(input_dir) as connection:
        expected = connection.sql(sql.build_statement(name))
        assert result.columns == expected.columns
        assert_same_rows(assert_schema_and_key(name, result), expected.fetchall())
    return result


@pytest.mark.parametrize(
    "name", ["receipt_features", "customer_timelines", "request_features"]
)
def test_query_matches_sql_with_broadcast_disabled(
    spark, odd_folder, name, monkeypatch, sql_settings
):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(catalogue, "MAX_BROADCAST_OFFERS", 0)
    monkeypatch.setattr(skew, "_fit_broadcast", lambda *_: False)
    _assert_matches(spark, odd_folder, name)


@pytest.mark.parametrize(
    ("name", "exact"),
    [
        ("covariate_density_by_offer", "exact_covariate_density"),
        ("spend_density_by_segment", "exact_spend_density"),
    ],
)
def test_binned_density_approximates_exact_density(spark, odd_folder, name, exact):
    result = to_pandas(QUERIES[name](spark, odd_folder))
    with _create_database(odd_folder) as connection:
        expected = connection.sql(sql.build_statement(exact)).df()
    group_cols = list(result.columns[:2])
    joined = result.merge(expected, on=[*group_cols, "point"], suffixes=("", "_exact"))
    assert 0 < len(joined) == len(result) == len(expected)
    assert joined.x.to_numpy() == pytest.approx(joined.x_exact.to_numpy(), abs=1e-9)
    peak_density = joined.groupby(group_cols).density_exact.transform("max")
    assert ((joined.density - joined.density_exact).abs() <= peak_density / 1000).all()
