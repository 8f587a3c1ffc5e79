"""Variable-order Markov models over the characters of short strings, with Witten-Bell smoothing.

Strings are read as UTF-8. Each n-gram is packed into an integer: a leading 1, then nine bits per
symbol, where symbol 256 pads the start of a string and marks its end. Dropping an n-gram's last
symbol gives its context.

Models are never pruned. The most frequent n-grams are serialized with the tasks and the rest are
fetched by joining a lookup table, so scores do not depend on how much of a model fits in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    length,
    monotonically_increasing_id,
    shiftright,
)

from promolens.functions.frames import union_all
from promolens.functions.skew import repartition_by_hash
from promolens.llm.arrays import flatten_bytes, concat_ranges, slice_batches
from promolens.llm.text import document_struct
from promolens.llm.workspace import Workspace, store

MAX_CONTEXT = 5
SLICE_BYTES = 2**18

_SYMBOL_BITS = 9
_BOUNDARY_SYMBOL = 256


def _extract_ngrams(
    strings: pa.Array, context: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams ending at each symbol, by context length, and symbol counts per string."""
    content, offsets = flatten_bytes(strings)
    symbols = np.insert(content.astype(np.int64), offsets[1:], _BOUNDARY_SYMBOL)
    lengths = np.diff(offsets) + 1
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    ngrams, packed = [], 0
    for lag in range(context + 1):
        lagged_symbols = np.where(
            positions >= lag, np.roll(symbols, lag), _BOUNDARY_SYMBOL
        )
        packed = packed | lagged_symbols << _SYMBOL_BITS * lag
        ngrams.append(packed | 1 << _SYMBOL_BITS * (lag + 1))
    return ngrams, lengths


def count_ngrams(examples: DataFrame, context: int) -> DataFrame:
    """Count the n-grams in ``string`` per boolean ``label``, returning ``label, gram, count``."""
    if not 0 <= context <= MAX_CONTEXT:
        raise ValueError(f"A context holds 0 to {MAX_CONTEXT} characters.")

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "string", SLICE_BYTES):
            labels = batch["label"].to_numpy(zero_copy_only=False)
            for label in np.unique(labels):
                ngrams, _ = _extract_ngrams(
                    batch["string"].filter(labels == label), context
                )
                unique_ngrams, counts = np.unique(
                    np.concatenate(ngrams), return_counts=True
                )
                columns = {
                    "label": np.full(len(counts), label),
                    "gram": unique_ngrams,
                    "count": counts,
                }
                yield pa.record_batch(columns)

    partial_counts = examples.select("label", "string").mapInArrow(
        count_batch_ngrams, "label boolean, gram long, count long"
    )
    return partial_counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))


def _top_k_count_threshold(counts: DataFrame, max_grams: int) -> int:
    """Return a lower bound on the top ``max_grams`` counts, to avoid sorting the long tail."""
    histogram = counts.groupBy(length(F.bin("count")).alias("bits")).count().collect()
    for bit_length, bucket_size in sorted(histogram, reverse=True):
        max_grams -= bucket_size
        if max_grams <= 0:
            return 2 ** (bit_length - 1)
    return 1


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.minimum(keys.searchsorted(query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def _merge_key_values(
    keys: np.ndarray, values: np.ndarray, new_keys: np.ndarray, new_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys, first_indices = np.unique(np.concatenate([keys, new_keys]), return_index=True)
    return keys, np.concatenate([values, new_values])[first_indices]


@dataclass(frozen=True)
class MarkovModel:
    """P(symbol | context) = share(n-gram) + escape(context) * P(symbol | shorter context).

    If only part of the model is in memory, ``table`` holds the full model as ``key, value`` rows:
    n-gram keys map to their discounted probability (share), and negated context keys map to their
    escape probability.
    """

    context: int
    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray
    table: DataFrame | None = None

    @classmethod
    def fit(cls, counts: DataFrame, context: int, max_grams: int) -> "MarkovModel":
        """Fit a model on all n-grams, keeping the ``max_grams`` most frequent in memory."""
        context_key = shiftright("gram", _SYMBOL_BITS)
        context_window = Window.partitionBy(context_key)
        total = F.sum(col("count") + 1).over(context_window)
        probabilities = counts.withColumns(
            {
                "share": col("count") / total,
                "escape": count("*").over(context_window) / total,
            }
        )
        top_ngrams, table = probabilities, None
        if counts.count() > max_grams:
            probabilities = store(probabilities)
            escapes = probabilities.select(-context_key, "escape").distinct()
            table = (
                probabilities.select("gram", "share")
                .union(escapes)
                .toDF("key", "value")
            )
            is_frequent = col("count") >= _top_k_count_threshold(counts, max_grams)
            top_ngrams = (
                probabilities.filter(is_frequent)
                .orderBy(desc("count"), "gram")
                .limit(max_grams)
            )
        collected = (
            top_ngrams.select("gram", "share", "escape").toArrow().sort_by("gram")
        )
        ngrams = collected["gram"].to_numpy()
        shares = collected["share"].to_numpy()
        contexts, first_indices = np.unique(ngrams >> _SYMBOL_BITS, return_index=True)
        return cls(
            context,
            ngrams,
            shares,
            contexts,
            collected["escape"].to_numpy()[first_indices],
            table,
        )

    def missing_keys(self, strings: pa.Array) -> np.ndarray:
        """Return the distinct keys that are needed to score ``strings`` but are not in memory."""
        ngrams = np.unique(np.concatenate(_extract_ngrams(strings, self.context)[0]))
        contexts = np.setdiff1d(ngrams >> _SYMBOL_BITS, self.contexts)
        return np.concatenate(
            [np.setdiff1d(ngrams, self.grams, assume_unique=True), -contexts]
        )

    def with_entries(self, entries: pa.Table) -> "MarkovModel":
        """Return a new in-memory model with these ``key, value`` rows merged into the arrays."""
        keys = entries["key"].to_numpy()
        values = entries["value"].to_numpy()
        return MarkovModel(
            self.context,
            *_merge_key_values(
                self.grams, self.shares, keys[keys > 0], values[keys > 0]
            ),
            *_merge_key_values(
                self.contexts, self.escapes, -keys[keys < 0], values[keys < 0]
            ),
        )

    def bits_per_character(self, strings: pa.Array) -> np.ndarray:
        """Return each string's negative log-likelihood per symbol, including the end marker."""
        if self.table is not None:
            raise ValueError(
                "Only part of this model is in memory; score with add_scores."
            )
        ngrams_by_order, lengths = _extract_ngrams(strings, self.context)
        probability = 1 / (_BOUNDARY_SYMBOL + 1)
        for ngrams in ngrams_by_order:
            escape = _lookup_sorted(
                self.contexts, self.escapes, ngrams >> _SYMBOL_BITS, 1.0
            )
            probability = (
                _lookup_sorted(self.grams, self.shares, ngrams, 0.0)
                + escape * probability
            )
        return (
            np.add.reduceat(-np.log2(probability), lengths.cumsum() - lengths) / lengths
        )


def add_scores(
    df: DataFrame, first_model: MarkovModel, second_model: MarkovModel
) -> DataFrame:
    """Add ``score``: bits per character of ``string`` under the first model minus the second."""
    if first_model.table is not None or second_model.table is not None:
        return _scores_by_lookup(df, [first_model, second_model])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "string", SLICE_BYTES):
            bits = [
                model.bits_per_character(batch["string"])
                for model in (first_model, second_model)
            ]
            yield batch.append_column("score", pa.array(bits[0] - bits[1]))

    return df.mapInArrow(score_batches, f"{df.schema.toDDL()}, score double")


def _scores_by_lookup(df: DataFrame, models: list[MarkovModel]) -> DataFrame:
    """Score rows in bounded-size blocks, joining each block to the model entries it needs.

    Lookup keys are deduplicated within each block.
    """
    in_memory_models = [replace(model, table=None) for model in models]
    partial_model_ids = [
        model_id for model_id, model in enumerate(models) if model.table is not None
    ]

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "string", SLICE_BYTES):
            yield batch.append_column(
                "block", pa.repeat(batch["row_id"][0], batch.num_rows)
            )

    def build_lookup_keys(block: pa.Table) -> pa.Table:
        keys = [
            in_memory_models[i].missing_keys(block["string"].combine_chunks())
            for i in partial_model_ids
        ]
        model_ids = np.repeat(
            partial_model_ids, [len(model_keys) for model_keys in keys]
        )
        block_ids = pa.repeat(block["block"][0], len(model_ids))
        return pa.table(
            {"asker": block_ids, "model": model_ids, "key": np.concatenate(keys)}
        )

    def score_block(block: pa.Table, block_entries: pa.Table) -> pa.Table:
        strings = block["string"].combine_chunks()
        model_ids = block_entries["model"].to_numpy()
        bits = [
            model.with_entries(
                block_entries.filter(model_ids == model_id)
            ).bits_per_character(strings)
            for model_id, model in enumerate(in_memory_models)
        ]
        return pa.table({"document": block["document"], "score": bits[0] - bits[1]})

    entries = union_all(
        [models[i].table.selectExpr(f"{i}L AS model", "*") for i in partial_model_ids]
    )
    indexed = df.select(
        document_struct(), "string", monotonically_increasing_id().alias("row_id")
    )
    with Workspace(df.sparkSession, "scores") as workspace:
        blocks = workspace.store(
            indexed.mapInArrow(assign_blocks, f"{indexed.schema.toDDL()}, block long")
        )
        lookup_keys = (
            repartition_by_hash(blocks.select("block", "string"), "block")
            .groupBy("block")
            .applyInArrow(build_lookup_keys, "asker long, model long, key long")
        )
        matched_entries = workspace.store(
            lookup_keys.join(entries.hint("merge"), ["model", "key"])
        )
        scored = (
            blocks.groupBy("block")
            .cogroup(matched_entries.groupBy("asker"))
            .applyInArrow(
                score_block, f"{blocks.select('document').schema.toDDL()}, score double"
            )
        )
        return store(scored.select("document.*", "score"))
