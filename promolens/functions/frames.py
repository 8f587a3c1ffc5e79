"""Helpers for combining and ranking DataFrames, and for running Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from promolens.functions.expressions import json_literal

Result = TypeVar("Result")

CONCURRENT_JOBS = 8


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model weights, without a Python worker."""
    return spark.sql(
        f"SELECT inline({json_literal(list(rows), f'ARRAY<STRUCT<{schema}>>')})"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*aggregate_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row, without a join."""
    union_df = union_all(aggregate_dfs)
    return union_df.selectExpr(*[f"max({name}) AS {name}" for name in union_df.columns])


def rank_offers(
    df: DataFrame, rank_col: str, order_by: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Rank each group's rows, one per offer, from 1 by ``order_by``; break ties by ``offer_id``."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return df.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY {order_by}, offer_id) AS {rank_col}",
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions in a thread pool, so that small jobs share the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
