"""Group near-duplicate documents into connected components by word-shingle Jaccard similarity.

A document with more unique shingles than the threshold allows cannot match any other. Most such
documents are pruned using only a sample of their shingles. The remaining candidates are
deduplicated by text and passed to :mod:`~promolens.llm.metric_join`. Pruning introduces no false
negatives. Shingles are 64-bit hashes.

A null or blank text has no shingles and forms a singleton group. Duplicate rows match like any
other copies. Null ids sort last, so a group's id is null only if all its member ids are null.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from promolens.functions.expressions import aliased_columns
from promolens.llm.arrays import lengths_to_offsets, list_column, slice_batches
from promolens.llm.components import connected_components, summarize_components
from promolens.llm.joins import salted_merge_join
from promolens.llm.metric_join import (
    MAX_CHUNK_ITEMS,
    compute_degrees,
    find_edges_and_degrees,
    find_spanning_edges,
)
from promolens.llm.set_index import MIN_PERCENT, validate_percent
from promolens.llm.shingles import shingle_sets
from promolens.llm.text import content_hash, doc_id, document_struct, text_or_empty
from promolens.llm.workspace import Workspace, store

SHINGLE_WORDS = 5

# Shingle sampling fraction, as a multiple of the fraction that must be unique to prune a document.
_PROBE_MARGIN = 1.5

_GROUP_COLUMNS = (
    "doc_id",
    "n_shingles",
    "coalesce(component_id, doc_id) AS component_id",
    "coalesce(n_members, 1) AS n_members",
)


def group_near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    width: int = SHINGLE_WORDS,
    chunk_items: int = MAX_CHUNK_ITEMS,
) -> DataFrame:
    """Return ``doc_id, n_shingles``, ``component_id`` (group's min id) and ``n_members`` per row."""
    members, groups = _find_groups(docs, min_percent, width, chunk_items)
    return salted_merge_join(members, groups, "key", salt_by="doc_id").selectExpr(
        *_GROUP_COLUMNS
    )


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = MIN_PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the full row with the lowest id in each group, breaking ties by hash."""
    members, groups = _find_groups(docs, min_percent, width, MAX_CHUNK_ITEMS)
    keyed_docs = docs.select(
        document_struct(), doc_id(), content_hash(text_or_empty()).alias("key")
    )
    joined = salted_merge_join(
        keyed_docs, groups, "key", "doc_id", counts=members.groupBy("key").count()
    )
    representatives = (
        joined.filter("root IS NOT NULL AND doc_id <=> component_id")
        .groupBy("root")
        .agg(*aliased_columns(document="min_by(document, xxhash64(to_json(document)))"))
    )
    return (
        joined.filter("root IS NULL")
        .select("document.*")
        .union(representatives.select("document.*"))
    )


def count_links(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    width: int = SHINGLE_WORDS,
    chunk_items: int = MAX_CHUNK_ITEMS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the exact number of other rows it matches.

    Exact duplicates add no cost, but unlike grouping, this is quadratic in near-duplicate count.
    """
    with Workspace(docs.sparkSession, "links") as workspace:
        members, candidate_sets = _build_candidate_sets(
            docs, min_percent, width, workspace
        )
        link_counts = store(
            _count_links_by_key(
                candidate_sets,
                compute_degrees(candidate_sets, min_percent, workspace, chunk_items),
            )
        )
    return salted_merge_join(members, link_counts, "key", salt_by="doc_id").selectExpr(
        "doc_id", "coalesce(n_links, 0) AS n_links"
    )


def group_and_count_links(
    docs: DataFrame,
    min_percent: int = MIN_PERCENT,
    width: int = SHINGLE_WORDS,
    chunk_items: int = MAX_CHUNK_ITEMS,
) -> DataFrame:
    """Return the :func:`group_near_duplicates` columns plus ``n_links`` (see :func:`count_links`)."""
    with Workspace(docs.sparkSession, "linked-groups") as workspace:
        members, candidate_sets = _build_candidate_sets(
            docs, min_percent, width, workspace
        )
        edges, degrees = find_edges_and_degrees(
            candidate_sets, min_percent, workspace, chunk_items
        )
        groups = summarize_components(
            candidate_sets, connected_components(edges, workspace), workspace
        )
        groups_with_counts = store(
            groups.join(_count_links_by_key(candidate_sets, degrees), "key")
        )
    return salted_merge_join(
        members, groups_with_counts, "key", salt_by="doc_id"
    ).selectExpr(*_GROUP_COLUMNS, "coalesce(n_links, 0) AS n_links")


def _count_links_by_key(candidate_sets: DataFrame, degrees: DataFrame) -> DataFrame:
    """Count the matching rows for each text key, including its exact duplicates."""
    joined = candidate_sets.join(degrees, "node", "left")
    return joined.selectExpr("key", "coalesce(n_links, 0) + count - 1 AS n_links")


def _find_groups(
    docs: DataFrame, min_percent: int, width: int, chunk_items: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row text keys and shingle counts, and groups of two or more rows by text key."""
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        members, candidate_sets = _build_candidate_sets(
            docs, min_percent, width, workspace
        )
        roots = connected_components(
            find_spanning_edges(candidate_sets, min_percent, workspace, chunk_items),
            workspace,
        )
        return members, store(summarize_components(candidate_sets, roots, workspace))


def _build_candidate_sets(
    docs: DataFrame, min_percent: int, width: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return per-row text keys and shingle counts, and each distinct candidate's shingle set."""
    validate_percent(min_percent)
    text = text_or_empty().alias("text")
    texts = docs.select(doc_id(), content_hash(text).alias("key"), text)
    with Workspace(docs.sparkSession, "probes") as sample_workspace:
        sampled_shingles = sample_workspace.store(
            _shingle_texts(texts, width, _PROBE_MARGIN * (1 - min_percent / 100))
        )
        members = store(sampled_shingles.drop("node", "items"))
        candidates = workspace.store(_filter_candidates(sampled_shingles, min_percent))
    candidate_texts = (
        salted_merge_join(
            texts, candidates, "key", "doc_id", counts=members.groupBy("key").count()
        )
        .filter("count IS NOT NULL")
        .drop("doc_id")
        .dropDuplicates(["key"])
    )
    return members, workspace.store(_shingle_texts(candidate_texts, width, share=1))


def _shingle_texts(texts: DataFrame, width: int, share: float) -> DataFrame:
    """Replace ``text`` with ``n_shingles`` and ``items``, the shingles hash-sampled at ``share``.

    Each row gets a ``node`` id, which is only stable once the result is materialized.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingles, offsets = shingle_sets(batch["text"], width)
            sample_mask = (shingles & 0xFFFF) < share * 0x10000
            yield (
                batch.drop_columns("text")
                .append_column("n_shingles", pa.array(np.diff(offsets)))
                .append_column(
                    "items",
                    list_column(
                        shingles[sample_mask], lengths_to_offsets(sample_mask)[offsets]
                    ),
                )
            )

    schema = f"{texts.drop('text').schema.toDDL()}, n_shingles long, items array<long>"
    return texts.mapInArrow(shingle_batches, schema).withColumn(
        "node", monotonically_increasing_id()
    )


def _filter_candidates(sampled_shingles: DataFrame, min_percent: int) -> DataFrame:
    """Keep the texts that have too few unique sampled shingles to rule out a match."""
    unique_counts = (
        sampled_shingles.selectExpr("node", "explode(items) AS item")
        .groupBy("item")
        .agg(*aliased_columns(holders="count(*)", node="min(node)"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(*aliased_columns(n_own="count(*)"))
    )
    return (
        sampled_shingles.join(unique_counts, "node", "left")
        .filter("n_shingles > 0")
        .filter(
            f"100 * (n_shingles - coalesce(n_own, 0)) >= {min_percent} * n_shingles"
        )
        .groupBy("key")
        .agg(*aliased_columns(first_id="min(doc_id)", count="count(*)"))
    )
