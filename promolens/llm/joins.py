"""Skew-resistant lookup joins and prefix sums."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from promolens.functions.skew import salted_left_join

MAX_BROADCAST_BYTES = 16 * 2**20


def adaptive_left_join(
    facts: DataFrame, dimension: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join with a broadcast if the dimension is small enough, otherwise with a salted join.

    ``dimension`` should already be materialized, since it is scanned to estimate its size.
    ``salt_by`` is a SQL expression on ``facts`` that varies among rows with the same join key.
    """
    size_bytes = dimension.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    if size_bytes <= MAX_BROADCAST_BYTES:
        return facts.join(broadcast(dimension), key, "left")
    return salted_left_join(facts, dimension, key, salt_by)


def salted_merge_join(
    facts: DataFrame, dimension: DataFrame, key: str, salt_by: str, **options
) -> DataFrame:
    """Left-join a table that grows with the corpus, always using a salted sort-merge join.

    Without the hint, Spark would broadcast the table while its compressed files are small, so a
    run on a sample would not reflect the shuffles needed for the full corpus.
    """
    return salted_left_join(facts, dimension, key, salt_by, hint="merge", **options)


def with_prefix_sum(
    df: DataFrame, output_col: str, amount: Column, order_by: Column
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount``, ordered by ``part`` and then ``order_by``.

    The ``part`` column is the id of the range partition that wrote the row. Only the per-partition
    totals go through a single task and are broadcast.
    """

    def sum_preceding(value: Column, window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(frame), lit(0))

    totals = df.groupBy("part").agg(F.sum(amount).alias("total"))
    offsets = totals.select(
        "part", sum_preceding(col("total"), Window.orderBy("part")).alias("base")
    )
    local_prefix_sum = sum_preceding(
        amount, Window.partitionBy("part").orderBy(order_by)
    )
    return df.join(broadcast(offsets), "part").select(
        *df.columns, (col("base") + local_prefix_sum).alias(output_col)
    )
