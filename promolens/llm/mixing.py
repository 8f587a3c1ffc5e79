"""Mix sources to target weights by upsampling or downsampling their documents.

Word counts are summed per source, and a word budget is allocated by weight. A source's sampling
rate is its target divided by its size. Each document is emitted ``floor(rate)`` times, plus once
more if a hash of its id and text is below the fractional part of the rate. This keeps sampling
deterministic across reruns and task retries.

Null is treated as a separate source. Null or blank texts have size 0 and are sampled normally, but
a source with no words has rate 0. Duplicate rows are each counted and get the same sampling hash.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from promolens.functions.frames import literal_table
from promolens.llm.joins import adaptive_left_join, with_prefix_sum
from promolens.llm.text import WORD, doc_id, document_struct, text_or_empty
from promolens.llm.workspace import Workspace, store
from promolens.settings import SEED

WEIGHT_CYCLE = (3.0, 1.0, 2.0)
BUDGET = 1.5
MAX_RATE = 2.0

Weights = Mapping[str | None, float] | Sequence[float]


def _word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD)).cast("long")


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("source_key")


def source_rates(
    docs: DataFrame,
    weights: Weights = WEIGHT_CYCLE,
    budget: float = BUDGET,
    max_rate: float = MAX_RATE,
) -> DataFrame:
    """Return one row per source with ``source, source_size, weight, target, rate``.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    assigned round-robin to the sources in code point order, nulls last. Targets sum to ``budget``
    times the total word count. Each is capped at ``max_rate`` times its source size, and the
    excess is redistributed to the other sources by weight.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_rate) < 0:
        raise ValueError(
            "Give at least one weight, and no negative weight, budget or rate."
        )
    source_sizes = docs.groupBy("source").agg(F.sum(_word_count()).alias("source_size"))
    with Workspace(docs.sparkSession, "mix") as workspace:
        sources = workspace.store(_assign_weights(source_sizes, weights, workspace))
        max_target = col("source_size") * float(max_rate)
        target = least(
            max_target,
            col("weight") * _solve_words_per_weight(sources, max_target, budget),
        )
        rate = coalesce(try_divide(target, "source_size"), lit(0.0))
        return store(sources.withColumns({"target": target, "rate": rate}))


def _assign_weights(
    source_sizes: DataFrame, weights: Weights, workspace: Workspace
) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [{"name": name, "weight": weight} for name, weight in weights.items()]
        weight_lookup = literal_table(
            source_sizes.sparkSession, rows, "name string, weight double"
        )
        joined = source_sizes.join(
            broadcast(weight_lookup), col("source").eqNullSafe(col("name")), "left"
        )
        return joined.selectExpr(
            "source", "source_size", "coalesce(weight, 0D) AS weight"
        )
    order = asc_nulls_last("source")
    partitioned = workspace.store(
        source_sizes.repartitionByRange(order).withColumn("part", spark_partition_id())
    )
    weight_cycle = array(*[lit(float(weight)) for weight in weights])
    weight = weight_cycle[(col("place") % len(weights)).cast("int")].alias("weight")
    return with_prefix_sum(partitioned, "place", lit(1), order).select(
        "source", "source_size", weight
    )


def _solve_words_per_weight(
    sources: DataFrame, max_target: Column, budget: float
) -> float:
    """Solve for words per unit weight by water-filling, until no more sources reach their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = max_target <= col("weight") * words_per_weight
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_capped, max_target).otherwise(0)
        )
        next_estimate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def sample_copy_counts(
    docs: DataFrame, rates: DataFrame, seed: int = SEED
) -> DataFrame:
    """Return each row as a ``document`` struct with ``size, source_size, target, copies``."""
    uniform_hash = (
        shiftrightunsigned(xxhash64(lit(seed), doc_id(), text_or_empty()), 11) / 2.0**53
    )
    keyed_docs = docs.select(
        document_struct(),
        _source_key(),
        _word_count().alias("size"),
        uniform_hash.alias("coin"),
    )
    keyed_rates = rates.select(_source_key(), "source_size", "target", "rate")
    return adaptive_left_join(
        keyed_docs, keyed_rates, "source_key", salt_by="coin"
    ).selectExpr(
        "document",
        "size",
        "source_size",
        "target",
        "coalesce(floor(rate) + int(coin < rate - floor(rate)), 0) AS copies",
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = SEED) -> DataFrame:
    """Emit each row once per sampled copy, keeping the input columns."""
    copy_counts = sample_copy_counts(docs, rates, seed)
    return copy_counts.selectExpr("inline(array_repeat(document, int(copies)))")
