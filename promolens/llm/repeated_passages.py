"""Exact substring deduplication: remove every byte of any long substring that occurs elsewhere.

Texts are compared as UTF-8 bytes, and matches never cross document boundaries. All occurrences are
removed, including overlapping ones within a document, and all are detected on the original input.

Equal substrings have the same anchor (:mod:`~promolens.llm.winnowing`), so corpus suffixes can be
partitioned by anchor into independent groups. Only anchors are shuffled at first, and segments with
a unique anchor are never extracted. Tasks merge the Burrows-Wheeler transforms of the remaining
segments (:mod:`~promolens.llm.bwt`), after identical texts and segments have been counted and
deduplicated. A group that is too large for one task, such as one skewed by a very common passage,
is split recursively using longer anchors. The result is exact.

Null text is treated as empty, and texts below the minimum length are left unchanged. Duplicate rows
count as ordinary copies, so the text is removed from all of them.
"""

import itertools
import math
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    inline,
    length,
    lit,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from promolens.functions.expressions import aliased_columns
from promolens.functions.frames import union_all
from promolens.functions.skew import repartition_by_hash
from promolens.llm.arrays import flatten_bytes, list_column, slice_batches
from promolens.llm.bwt import SHARD_BYTES, repeated_intervals
from promolens.llm.joins import salted_merge_join
from promolens.llm.text import (
    bind,
    content_hash,
    doc_id,
    document_struct,
    text_or_empty,
)
from promolens.llm.winnowing import Winnower
from promolens.llm.workspace import Workspace, store

MIN_BYTES = 400
MAX_GROUP_BYTES = 2**20

# Shorter anchors mean fewer anchors, but more false positives (shared anchor, no duplicate).
_FIRST_ANCHOR_SHARE = 0.4
_SEGMENTS_TYPE = "array<struct<anchor: long, start: long, end: long, recurs: boolean>>"
_FULL_SPAN_COLUMNS = ("key", "0L AS start", "n_bytes AS end")


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_group_bytes: int = MAX_GROUP_BYTES
) -> DataFrame:
    """Return each row's ``document`` struct, ``n_bytes``, removed spans and remaining content.

    ``spans`` holds the maximal removed ranges as ``start`` and ``end``, and ``kept`` the remaining
    bytes. A match can start or end mid-character; ``kept_text`` drops such partial characters.
    """
    if min_bytes < 1:
        raise ValueError("A repeat is at least one byte long.")
    content = text_or_empty().cast("binary").alias("content")
    keyed_docs = docs.select(
        document_struct(), doc_id(), content_hash(content).alias("key"), content
    )
    with Workspace(docs.sparkSession, "repeats") as workspace:
        strings = keyed_docs.filter(length("content") >= min_bytes).drop("document")
        anchor_bytes = math.ceil(_FIRST_ANCHOR_SHARE * min_bytes)
        intervals = _RepeatFinder(min_bytes, max_group_bytes, workspace).intervals(
            strings, anchor_bytes, "doc_id"
        )
        spans = store(_merge_intervals(intervals))
    docs_with_spans = salted_merge_join(
        keyed_docs.drop("content"), spans, "key", salt_by="doc_id"
    ).withColumns(
        {
            "content": text_or_empty("document.text").cast("binary"),
            "spans": coalesce("spans", array()),
        }
    )
    return docs_with_spans.select(
        "document",
        length("content").cast("long").alias("n_bytes"),
        "spans",
        _remaining_bytes(whole_characters=False).cast("binary").alias("kept"),
        _remaining_bytes(whole_characters=True).alias("kept_text"),
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove duplicate substrings from ``text``, updating ``n_chars`` if that column exists.

    Other columns and unaffected rows are unchanged. Rows reduced to only whitespace are dropped.
    """
    updated_doc = col("document").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", n_chars)
    non_blank_docs = F.filter(
        array(updated_doc), lambda document: document["text"].rlike(r"\S")
    )
    output_rows = when(size("spans") > 0, non_blank_docs).otherwise(array("document"))
    return find_repeated_spans(docs, min_bytes).select(inline(output_rows))


class _RepeatFinder:
    def __init__(self, min_bytes: int, max_group_bytes: int, workspace: Workspace):
        self._min_bytes = min_bytes
        self._max_group_bytes = max_group_bytes
        self._work = workspace

    def intervals(
        self, strings: DataFrame, anchor_bytes: int, salt_by: str
    ) -> DataFrame:
        """Find repeated intervals ``key, start, end`` in ``key, content`` rows; they may overlap."""
        summaries = self._work.store(
            _summarize_strings(strings, self._min_bytes, anchor_bytes)
        )
        shared_segments = self._work.store(self._shared_stretches(summaries))
        key_counts = summaries.selectExpr("key", "copies AS count")
        segments = self._work.store(
            salted_merge_join(
                strings, shared_segments, "key", salt_by, counts=key_counts
            )
            .filter("stretches IS NOT NULL")
            .dropDuplicates(["key"])
            .select(col("key").alias("owner"), inline(_extract_segments()))
            .withColumn("key", content_hash(col("content")))
        )
        segment_intervals = self._work.store(
            self._within_groups(segments, anchor_bytes)
        )
        absolute_intervals = (
            salted_merge_join(
                segments.select("key", "owner", "offset"),
                segment_intervals,
                "key",
                "owner, offset",
            )
            .filter("start IS NOT NULL")
            .selectExpr(
                "owner AS key", "offset + start AS start", "offset + end AS end"
            )
        )
        return (
            summaries.filter("copies > 1")
            .selectExpr(*_FULL_SPAN_COLUMNS)
            .union(absolute_intervals)
        )

    def _shared_stretches(self, summaries: DataFrame) -> DataFrame:
        """Collect each string's segments whose anchor occurs at more than one position."""
        segments = summaries.selectExpr("key", "inline(stretches)")
        anchor_counts = segments.groupBy("anchor").agg(
            *aliased_columns(count="sum(1 + int(recurs))")
        )
        shared_anchors = self._work.store(anchor_counts.filter("count > 1"))
        return (
            salted_merge_join(
                segments,
                shared_anchors,
                "anchor",
                salt_by="key, start",
                counts=shared_anchors,
            )
            .filter("count IS NOT NULL")
            .groupBy("key")
            .agg(
                *aliased_columns(
                    stretches="collect_list(struct(anchor, start, end, recurs))"
                )
            )
        )

    def _within_groups(self, segments: DataFrame, anchor_bytes: int) -> DataFrame:
        """Find the repeated intervals in each distinct segment."""
        distinct_segments = self._work.store(
            segments.groupBy("key", "anchor")
            .agg(
                *aliased_columns(
                    content="first(content)", recurs="max(recurs)", copies="count(*)"
                )
            )
            .selectExpr("*", "bigint(length(content)) AS n_bytes")
        )
        candidate_groups = self._work.store(
            distinct_segments.groupBy("anchor")
            .agg(
                *aliased_columns(
                    load="sum(n_bytes)",
                    places="sum(1 + int(recurs))",
                    fewest="min(copies)",
                )
            )
            .filter("places > 1 AND fewest = 1")
            .select("anchor", "load")
        )
        # Once the anchor spans the whole window, a group cannot be split further: it holds a
        # single window, in segments of a few different lengths.
        can_split = anchor_bytes < self._min_bytes
        needs_split = (col("load") > self._max_group_bytes) & lit(can_split)
        candidates = salted_merge_join(
            distinct_segments, candidate_groups, "anchor", "key"
        ).filter("load IS NOT NULL")
        interval_dfs = [
            distinct_segments.filter("copies > 1").selectExpr(*_FULL_SPAN_COLUMNS),
            _merge_groups(candidates.filter(~needs_split), self._min_bytes),
        ]
        if candidate_groups.filter(needs_split).count():
            next_anchor_bytes = self._min_bytes - (self._min_bytes - anchor_bytes) // 8
            skewed_segments = candidates.filter(needs_split).select("key", "content")
            interval_dfs.append(
                self.intervals(
                    self._work.store(skewed_segments), next_anchor_bytes, salt_by="key"
                )
            )
        return union_all(interval_dfs)


def _summarize_strings(
    strings: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return each distinct string's length, copy count and segments, without its content."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        winnower = Winnower(min_bytes, anchor_bytes)
        for batch in slice_batches(batches, "content"):
            content, offsets = flatten_bytes(batch["content"])
            segments = winnower.stretches(content, offsets)
            segment_structs = pa.StructArray.from_arrays(
                segments[1:], segments._fields[1:]
            )
            segment_lists = list_column(
                segment_structs, segments.string.searchsorted(np.arange(len(offsets)))
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_bytes": np.diff(offsets),
                    "stretches": segment_lists,
                }
            )

    return (
        strings.select("key", "content")
        .mapInArrow(
            summarize_batches, f"key binary, n_bytes long, stretches {_SEGMENTS_TYPE}"
        )
        .groupBy("key", "n_bytes")
        .agg(*aliased_columns(stretches="first(stretches)", copies="count(*)"))
    )


def _slice_bytes(content: Column, start: Column, end: Column) -> Column:
    return substring(content, (start + 1).cast("int"), (end - start).cast("int"))


def _extract_segments() -> Column:
    def extract_segment(content: Column, segment: Column) -> Column:
        return struct(
            segment["anchor"].alias("anchor"),
            segment["recurs"].alias("recurs"),
            segment["start"].alias("offset"),
            _slice_bytes(content, segment["start"], segment["end"]).alias("content"),
        )

    return bind(
        col("content"),
        lambda content: transform(
            "stretches", lambda segment: extract_segment(content, segment)
        ),
    )


def _batch_anchor_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Yield batches of rows sized to fill two shards, without splitting an anchor group."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    buffer, buffer_bytes = [], 0
    for _, group in itertools.groupby(rows, itemgetter(0)):
        group_rows = [(key, content) for _, key, content in group]
        group_bytes = sum(len(content) + 1 for _, content in group_rows)
        if buffer and buffer_bytes + group_bytes > 2 * SHARD_BYTES:
            yield buffer
            buffer, buffer_bytes = [], 0
        buffer += group_rows
        buffer_bytes += group_bytes
    if buffer:
        yield buffer


def _merge_groups(segments: DataFrame, min_bytes: int) -> DataFrame:
    def find_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_anchor_groups(batches):
            keys, strings = zip(*rows)
            string_indices, starts, ends = repeated_intervals(strings, min_bytes)
            yield pa.record_batch(
                {
                    "key": pa.array(keys).take(string_indices),
                    "start": starts,
                    "end": ends,
                }
            )

    partitioned = repartition_by_hash(
        segments.select("anchor", "key", "content"), "anchor"
    )
    sorted_segments = partitioned.sortWithinPartitions("anchor")
    return sorted_segments.mapInArrow(
        find_intervals, "key binary, start long, end long"
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each text's overlapping and adjacent intervals into a sorted array."""
    window_spec = "PARTITION BY key ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals.selectExpr("*", f"start > {prev_max_end} AS after_gap")
        .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS run")
        .groupBy("key", "run")
        .agg(*aliased_columns(span="struct(min(start) AS start, max(end) AS end)"))
        .groupBy("key")
        .agg(*aliased_columns(spans="sort_array(collect_list(span))"))
    )


def _character_boundary(content: Column, offset: Column, step: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``offset`` in the direction of ``step``."""
    positions = [offset + step * distance for distance in range(4)]
    continuation_range = lit(b"\x80"), lit(b"\xbf")
    boundaries = [
        when(~_slice_bytes(content, p, p + 1).between(*continuation_range), p)
        for p in positions
    ]
    return coalesce(*boundaries, offset)


def _remaining_bytes(whole_characters: bool) -> Column:
    """Concatenate the bytes of ``content`` that fall outside ``spans``."""

    def concat_gaps(content: Column) -> Column:
        def slice_gap(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _character_boundary(content, start, step=1)
                end = _character_boundary(content, end, step=-1)
            return _slice_bytes(content, start, end).cast("string")

        starts = array_prepend("spans.end", lit(0).cast("long"))
        ends = array_append("spans.start", length(content).cast("long"))
        return concat_ws("", zip_with(starts, ends, slice_gap))

    return bind(col("content"), concat_gaps)
