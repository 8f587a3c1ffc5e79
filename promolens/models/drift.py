"""Measure feature drift between training data and scoring data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id

from promolens.functions.expressions import aliased_columns, string_literal
from promolens.functions.frames import union_all
from promolens.operators.features import FEATURES
from promolens.sources.scratch import materialize

_VALUE_TOLERANCE = 1e-9


def _value_counts(
    samples: Mapping[str, DataFrame], features: Sequence[str]
) -> DataFrame:
    """Count each distinct ``feature`` and ``value`` pair, with one count column per sample."""
    value_exprs = [f"double(coalesce({name}, 0)) AS {name}" for name in features]
    return (
        union_all(
            df.selectExpr(f"'{sample}' AS side", *value_exprs)
            for sample, df in samples.items()
        )
        .unpivot("side", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            *aliased_columns(
                **{sample: f"count_if(side = '{sample}')" for sample in samples}
            )
        )
    )


def _with_ecdf(counts: DataFrame, samples: Sequence[str]) -> DataFrame:
    """Add a ``probe`` row just above each value, and each sample's empirical CDF at every row.

    The rows are range-partitioned and materialized. Each partition computes its own cumulative
    counts and adds an offset per feature: the total count of all preceding partitions.
    """
    probes = counts.selectExpr(
        "feature", f"value + {_VALUE_TOLERANCE} AS value", "true AS probe"
    )
    partitioned_df = materialize(
        union_all([counts, probes])
        .fillna(0, list(samples))
        .repartitionByRange("feature", "value")
        .withColumn("part", spark_partition_id())
    )
    running_window = "OVER (PARTITION BY feature ORDER BY part)"
    total_window = "OVER (PARTITION BY feature)"
    offsets = (
        partitioned_df.groupBy("feature", "part")
        .agg(*aliased_columns(**{sample: f"sum({sample})" for sample in samples}))
        .selectExpr(
            "feature",
            "part",
            *[
                f"sum({sample}) {running_window} - {sample} AS {sample}_before"
                for sample in samples
            ],
            *[f"sum({sample}) {total_window} AS {sample}_total" for sample in samples],
        )
    )
    local_window = "OVER (PARTITION BY feature, part ORDER BY value)"
    ecdf_exprs = [
        f"try_divide({sample}_before + sum({sample}) {local_window}, {sample}_total) AS {sample}_share"
        for sample in samples
    ]
    return partitioned_df.join(broadcast(offsets), ["feature", "part"]).selectExpr(
        "*", *ecdf_exprs
    )


def _mean_sql(sample: str) -> str:
    return (
        f"sum(value * {sample}) FILTER (WHERE {sample} > 0) / nullif(sum({sample}), 0)"
    )


def _comparison_sql(population: str, sample: str) -> str:
    out_of_range = (
        f"value < lowest - {_VALUE_TOLERANCE} OR value > highest + {_VALUE_TOLERANCE}"
    )
    return f"""struct(
        {string_literal(population)} AS population, sum({sample}) AS n,
        {_mean_sql(sample)} AS scored_mean, {_mean_sql("history")} AS history_mean,
        sum(if({out_of_range}, {sample}, 0)) AS n_outside,
        max(abs({sample}_share - history_share)) FILTER (WHERE probe) AS distance)"""


def feature_drift(
    history: DataFrame,
    populations: Mapping[str, DataFrame],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compare each feature's distribution in each named population with the training ``history``.

    ``n_outside`` counts the values outside the training range, where models must extrapolate, and
    ``distance`` is the exact Kolmogorov-Smirnov distance. Nulls are treated as 0, and values within
    1e-9 as equal. Empty populations are omitted, and an empty history gives an empty result.
    """
    aliases = {name: f"scored_{index}" for index, name in enumerate(populations)}
    samples = {"history": history} | {
        aliases[name]: df for name, df in populations.items()
    }
    counts = materialize(_value_counts(samples, features))
    train_values = counts.filter("history > 0").groupBy("feature")
    bounds = broadcast(
        train_values.agg(*aliased_columns(lowest="min(value)", highest="max(value)"))
    )
    comparisons = ", ".join(
        _comparison_sql(name, sample) for name, sample in aliases.items()
    )
    return (
        _with_ecdf(counts, list(samples))
        .join(bounds, "feature")
        .groupBy("feature")
        .agg(*aliased_columns(comparisons=f"array({comparisons})"))
        .selectExpr("feature", "inline(comparisons)")
        .filter("n > 0")
        .selectExpr("population", "* EXCEPT (population)")
    )
