"""Grouped Gaussian kernel density estimation (KDE)."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from promolens.functions.expressions import aliased_columns
from promolens.functions.skew import join_group_summary, repartition_by_hash

GRID_POINTS = 100
BINS_PER_BANDWIDTH = 6


def kernel_density(
    df: DataFrame, keys: Sequence[str], num_points: int = GRID_POINTS
) -> DataFrame:
    """Estimate the density of ``value``, grouped by ``keys``, at evenly spaced points ``x``.

    The bandwidth follows Scott's rule. The grid extends three bandwidths beyond the data, clipped
    to the columns ``clip_low`` and ``clip_high`` where they are not null; values outside it still
    contribute. Groups with a single distinct value or an empty clipped range produce no rows.

    Values are pre-aggregated into narrow bins, each represented by its mean and variance. The error
    is well under 0.1% of the peak density, and the cost of evaluating the grid is independent of
    the row count. ``df`` is scanned twice.
    """
    df = df.filter("value IS NOT NULL")
    scott_bandwidth = "stddev_samp(value) * pow(count(*), -0.2D)"
    grid_params_df = (
        df.groupBy(*keys)
        .agg(
            *aliased_columns(
                n="count(*)",
                bandwidth=f"if(min(value) < max(value), {scott_bandwidth}, 0D)",
                low=f"greatest(min(value) - 3 * {scott_bandwidth}, max(clip_low))",
                high=f"least(max(value) + 3 * {scott_bandwidth}, min(clip_high))",
            )
        )
        .filter("bandwidth > 0 AND low < high")
    )
    bin_index = f"floor((value - low) / bandwidth * {BINS_PER_BANDWIDTH})"
    bins_df = (
        join_group_summary(df, grid_params_df, keys)
        .groupBy(
            *keys, "n", "bandwidth", "low", "high", *aliased_columns(bin=bin_index)
        )
        .agg(
            *aliased_columns(
                share="count(*) / n",
                centre="avg(value)",
                width="sqrt(bandwidth * bandwidth + var_pop(value))",
            )
        )
    )
    z_score = "((x - centre) / width)"
    kernel = f"exp(-0.5D * {z_score} * {z_score}) / (width * {math.sqrt(2 * math.pi)}D)"
    return (
        repartition_by_hash(bins_df, *keys)
        .selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS point")
        .selectExpr("*", f"low + point * (high - low) / {num_points - 1} AS x")
        .groupBy(*keys, "point")
        .agg(*aliased_columns(x="max(x)", density=f"sum(share * {kernel})"))
    )
