"""Exact quantiles for high-cardinality columns that do not fit in a single task's memory."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from promolens.functions.expressions import aliased_columns

SKETCH_ACCURACY = 10_000
MAX_CANDIDATES = 50_000
_SKETCH_MARGIN = 3 / SKETCH_ACCURACY


def exact_quantile(
    df: DataFrame, column: str, quantile: float, max_candidates: int = MAX_CANDIDATES
) -> float | None:
    """Return the linearly interpolated value at sorted position ``quantile * (n - 1)``.

    Spark's ``percentile`` collects every distinct value in a single task. This instead bounds the
    target with a quantile sketch and finds the ranks of those bounds with exact counts. Each pass
    keeps about 0.1% of the values, until few enough remain to sort. ``df`` is scanned several
    times, so it should be materialized. Nulls are ignored; returns ``None`` if there are no values.
    """
    values = df.selectExpr(f"double({column}) AS value").filter("value IS NOT NULL")
    count = values.count()
    if count == 0:
        return None
    # Floating-point error could push an integer position up and interpolate past a tied value.
    position = Fraction(str(quantile)) * (count - 1)
    lower = math.floor(position)
    upper = math.ceil(position)
    by_rank = _values_at_ranks(values, count, {lower, upper}, max_candidates)
    if by_rank[lower] == by_rank[upper]:
        return by_rank[lower]
    return by_rank[lower] + float(position - lower) * (by_rank[upper] - by_rank[lower])


def _values_at_ranks(
    values: DataFrame, count: int, ranks: set[int], max_candidates: int
) -> dict[int, float]:
    """Return the values at the given adjacent zero-based ranks among ``count`` values."""
    if count <= max_candidates:
        rank_exprs = {
            f"rank_{rank}": f"sort_array(collect_list(value))[{rank}]" for rank in ranks
        }
        return dict(zip(ranks, values.agg(*aliased_columns(**rank_exprs)).first()))

    margin = _SKETCH_MARGIN + 1 / count
    percentiles = (
        max(min(ranks) / count - margin, 0.0),
        min(max(ranks) / count + margin, 1.0),
    )
    low, high = values.selectExpr(
        f"percentile_approx(value, array{percentiles}, {SKETCH_ACCURACY})"
    ).first()[0]
    value_col = values.value
    # Buckets in ascending order, as (predicate, constant value or None if the values can vary).
    buckets = [
        (value_col < low, None),
        (value_col == low, low),
        ((value_col > low) & (value_col < high), None),
        ((value_col > low) & (value_col == high), high),
        (value_col > high, None),
    ]
    bucket_sizes = values.agg(
        *[count_if(condition) for condition, _ in buckets]
    ).first()

    by_rank, offset = {}, 0
    for (condition, constant), size in zip(buckets, bucket_sizes):
        if local_ranks := {
            rank - offset for rank in ranks if offset <= rank < offset + size
        }:
            if constant is None:
                matches = _values_at_ranks(
                    values.filter(condition), size, local_ranks, max_candidates
                )
            else:
                matches = dict.fromkeys(local_ranks, constant)
            by_rank.update({offset + rank: value for rank, value in matches.items()})
        offset += size
    return by_rank
