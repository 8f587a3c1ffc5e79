"""Skew-resistant joins and row replication for data with hot keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from promolens.functions.frames import literal_table

ROWS_PER_SLICE = 100_000
MAX_HOT_KEYS = 1_000
MAX_SUMMARY_ROWS = 10_000
MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ROW = 48

BUSY_ROWS, BUSY_SHARE = 20_000, 0.02
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 400_000
_LOAD_BUCKETS = 2**14
BLOOM_FILTER_WORDS = 2**19


@dataclass(frozen=True)
class KeyLoad:
    """Skew statistics for a key: a SQL predicate for hot keys (``busy``) and the total task count.

    Rows are counted in a fixed number of hash buckets, so profiling shuffles very little data.
    A key that hashes to the same bucket as a hot key is also treated as hot.
    """

    key: str
    busy: str
    tasks: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyLoad":
        """Profile the key distribution; hot key detection is deterministic."""
        bucket = f"pmod(xxhash64({key}), {_LOAD_BUCKETS})"
        counts = dict(df.groupBy(expr(bucket)).count().collect())
        total = sum(counts.values())
        threshold = 1.5 * total / _LOAD_BUCKETS + min(BUSY_ROWS, BUSY_SHARE * total)
        hot_buckets = ", ".join(
            str(index) for index in sorted(counts) if counts[index] > threshold
        )
        return cls(
            key,
            f"{bucket} IN ({hot_buckets})" if hot_buckets else "false",
            _estimate_task_count(df, total),
        )

    @classmethod
    def even(cls, df: DataFrame, key: str) -> "KeyLoad":
        """Build statistics from the row count alone, for materialized data with no hot keys."""
        return cls(key, "false", _estimate_task_count(df, df.count()))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        return df.filter(f"NOT ({self.busy})"), df.filter(self.busy)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key into partitions small enough to sort in memory."""
        return df.repartition(self.tasks, self.key)


def _estimate_task_count(df: DataFrame, count: int) -> int:
    cores = df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        max(min(cores, count / MIN_ROWS_PER_TASK), count / MAX_ROWS_PER_TASK, 2)
    )


def repartition_by_hash(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before exploding or scoring them.

    Adaptive query execution sizes partitions by input bytes and would otherwise coalesce them.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def repeat_rows(
    df: DataFrame, count_col: str, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Replicate each row ``count_col`` times, adding a zero-based ``copy`` index.

    Large counts are split into slices that are exploded in separate tasks.
    """
    columns = df.columns
    slices_df = df.filter(f"{count_col} > 0").selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {rows_per_slice}L)) AS first_copy"
    )
    last_copy = f"least(first_copy + {rows_per_slice}, {count_col}) - 1"
    return repartition_by_hash(slices_df, *columns, "first_copy").selectExpr(
        *columns, f"explode(sequence(first_copy, {last_copy})) AS copy"
    )


def salted_left_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    salt_by: str,
    rows_per_slice: int = ROWS_PER_SLICE,
    counts: DataFrame | None = None,
    hint: str | None = None,
) -> DataFrame:
    """Left-join a dimension of any size to a fact table whose join key is skewed or often null.

    Fact rows with hot keys are salted by the hash of ``salt_by``, and only those keys' dimension
    rows are replicated per salt value. Only the hot key list is broadcast, so its length is capped;
    any key beyond the cap holds under 0.1% of the fact rows and is joined unsalted, with the same
    result. Pass ``counts``, with a ``count`` for at least the hot keys, to avoid an extra scan of
    ``facts``. ``hint`` sets the join strategy.
    """
    if counts is None:
        counts = facts.filter(f"{key} IS NOT NULL").groupBy(key).count()
    hot_keys_df = broadcast(
        counts.selectExpr(key, f"ceil(count / {rows_per_slice}) AS slices")
        .filter("slices > 1")
        .orderBy(desc("slices"), key)
        .limit(MAX_HOT_KEYS)
    )
    salt_hash = f"xxhash64({salt_by})"
    salted_facts_df = facts.join(hot_keys_df, key, "left").selectExpr(
        *facts.columns,
        f"if({key} IS NULL, {salt_hash}, pmod({salt_hash}, coalesce(slices, 1))) AS salt",
    )
    salted_dimension_df = dimension.join(hot_keys_df, key, "left").selectExpr(
        *dimension.columns, "explode(sequence(0L, coalesce(slices, 1) - 1)) AS salt"
    )
    if hint:
        salted_dimension_df = salted_dimension_df.hint(hint)
    return salted_facts_df.join(salted_dimension_df, [key, "salt"], "left").drop("salt")


def _fit_broadcast(keys: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether a DataFrame with a single string column is small enough to broadcast."""
    (key,) = keys.columns
    size_expr = f"coalesce(sum(octet_length({key}) + {_BYTES_PER_ROW}), 0)"
    return keys.selectExpr(f"{size_expr} <= {max_bytes}").first()[0]


def prefilter(
    df: DataFrame, keys: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Drop unmatched rows before a join: all via broadcast if possible, else most via Bloom filter."""
    keys = keys.distinct()
    if not _fit_broadcast(keys, max_bytes):
        return apply_bloom_filter(df, keys)
    return df.join(broadcast(keys), keys.columns, "left_semi").select(*df.columns)


def apply_bloom_filter(
    facts: DataFrame,
    keys: DataFrame,
    how: str = "left_semi",
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Keep fact rows whose key is in ``keys`` or is a false positive, without shuffling ``facts``.

    Each key hashes to one bit in a fixed number of 64-bit ``words``. Only this bitmap is broadcast,
    regardless of the number of keys; more keys just raise the false positive rate. 'left_anti'
    returns the complement.
    """
    (key,) = keys.columns
    word_index = f"pmod(shiftright(xxhash64({key}), 6), {words})"
    mask = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bitmap_df = keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    is_bit_set = expr(f"{word_index} = _word AND _bits & {mask} != 0")
    return facts.join(broadcast(bitmap_df), is_bit_set, how)


def semi_join(
    facts: DataFrame,
    keys: DataFrame,
    salt_by: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Semi-join to ``keys``: broadcast them if they fit, else use a Bloom filter and salting."""
    (key,) = keys.columns
    keys = keys.distinct()
    if _fit_broadcast(keys, max_bytes):
        return facts.join(broadcast(keys), key, "left_semi").select(*facts.columns)
    lookup_df = keys.selectExpr(key, "true AS wanted")
    joined_df = salted_left_join(
        apply_bloom_filter(facts, keys), lookup_df, key, salt_by
    )
    return joined_df.filter("wanted").select(*facts.columns)


def anti_join(
    facts: DataFrame,
    keys: DataFrame,
    salt_by: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return fact rows with no match in ``keys``, the complement of :func:`semi_join`."""
    (key,) = keys.columns
    keys = keys.distinct()
    if _fit_broadcast(keys, max_bytes):
        return facts.join(broadcast(keys), key, "left_anti").select(*facts.columns)
    lookup_df = keys.selectExpr(key, "true AS listed")
    false_positives_df = salted_left_join(
        apply_bloom_filter(facts, keys), lookup_df, key, salt_by
    ).filter("listed IS NULL")
    return apply_bloom_filter(facts, keys, "left_anti").unionByName(
        false_positives_df.drop("listed")
    )


def join_group_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    max_groups: int = MAX_SUMMARY_ROWS,
) -> DataFrame:
    """Inner-join a summary with one row per group back to its source rows.

    A low group count implies large groups, so the summary is collected and broadcast to avoid
    shuffling ``df``. Falls back to a regular join above ``max_groups``.
    """
    summary_rows = summary.take(max_groups + 1)
    if len(summary_rows) <= max_groups:
        records = [row.asDict() for row in summary_rows]
        summary = broadcast(
            literal_table(df.sparkSession, records, summary.schema.toDDL())
        )
    return df.join(summary, list(keys))
