"""Exact set similarity join in the metric space of Jaccard distance.

Disjoint sets are all at distance 1, so a few random pivots cannot partition the data. Instead, the
most central set containing each indexed item becomes a pivot, unless it is within twice the join
radius of a more central one. Sets are compared only with pivots that share an indexed item. Then:

1. Each set is assigned to the Voronoi *cell* of its nearest pivot.
2. A set that shares an indexed item with a member of another cell is replicated to that cell,
   unless the triangle inequality rules out a match. A cell and its replicas form a *region*.
3. Sets linked to the pivot are connected through it, and need not be compared with each other.
   The rest of a region is joined recursively: within tasks in bounded-size tiles, and across the
   cluster with new pivots when it exceeds one tile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from promolens.functions.expressions import double_literal, aliased_columns
from promolens.functions.frames import union_all
from promolens.functions.skew import salted_left_join
from promolens.llm.joins import salted_merge_join
from promolens.llm.set_index import (
    compare,
    candidate_pair_condition,
    prefix_postings,
    with_leaders,
)
from promolens.llm.voronoi import TOLERANCE, LinkedRegion, Region
from promolens.llm.workspace import Workspace

MAX_CHUNK_ITEMS = 2**18

# Fixed per-set task overhead, measured in items and independent of the set's size.
_SET_OVERHEAD = 64


def find_spanning_edges(
    sets: DataFrame,
    threshold_pct: int,
    workspace: Workspace,
    chunk_items: int = MAX_CHUNK_ITEMS,
) -> DataFrame:
    """Return ``node, other`` edges with the same connected components as the similarity graph.

    ``sets`` should already be materialized.
    """
    return _spanning_edges_from_regions(
        sets,
        *_build_regions(sets, threshold_pct, workspace),
        threshold_pct,
        workspace,
        chunk_items,
    )


def find_edges_and_degrees(
    sets: DataFrame,
    threshold_pct: int,
    workspace: Workspace,
    chunk_items: int = MAX_CHUNK_ITEMS,
) -> tuple[DataFrame, DataFrame]:
    """Combine :func:`find_spanning_edges` and :func:`compute_degrees`, building regions once."""
    cells, regions = _build_regions(sets, threshold_pct, workspace)
    edges = _spanning_edges_from_regions(
        sets, cells, regions, threshold_pct, workspace, chunk_items
    )
    return edges, _degrees_from_regions(
        sets, regions, threshold_pct, workspace, chunk_items
    )


def _spanning_edges_from_regions(
    sets: DataFrame,
    cells: DataFrame,
    regions: DataFrame,
    threshold_pct: int,
    workspace: Workspace,
    chunk_items: int,
) -> DataFrame:
    edge_dfs = [regions.filter("linked").selectExpr("node", "pivot AS other")]

    chunked = workspace.store(_assign_chunks(regions, chunk_items))
    overflow_nodes = (
        chunked.filter("NOT linked AND open_chunks > 1").select("node").distinct()
    )
    # Recurse with new pivots only if that at least halves the input, to bound the recursion depth.
    should_recurse = 0 < overflow_nodes.count() <= cells.count() // 2
    if should_recurse:
        overflow_sets = workspace.store(sets.join(overflow_nodes, "node"))
        edge_dfs.append(
            find_spanning_edges(overflow_sets, threshold_pct, workspace, chunk_items)
        )
    edge_dfs.append(
        _join_tiles(chunked, sets, threshold_pct, among_open=not should_recurse)
    )
    return union_all(edge_dfs)


def compute_degrees(
    sets: DataFrame,
    threshold_pct: int,
    workspace: Workspace,
    chunk_items: int = MAX_CHUNK_ITEMS,
) -> DataFrame:
    """Compute ``n_links`` for each ``node`` in a region: the sum of its neighbours' ``count``.

    Unlike :func:`find_spanning_edges`, this must evaluate every pair, so the cost is quadratic
    within a cluster of near-duplicates. The work is split into bounded-size tiles, and pairs are
    aggregated within each task rather than shuffled.
    """
    _, regions = _build_regions(sets, threshold_pct, workspace)
    return _degrees_from_regions(sets, regions, threshold_pct, workspace, chunk_items)


def _degrees_from_regions(
    sets: DataFrame,
    regions: DataFrame,
    threshold_pct: int,
    workspace: Workspace,
    chunk_items: int,
) -> DataFrame:
    def compute_tile_degrees(tile: pa.Table) -> pa.Table:
        region = LinkedRegion(*_flatten_items(tile), threshold_pct)
        region.join()
        chunk_ids, is_primary, counts = (
            tile[name].to_numpy() for name in ("chunk", "at_home", "count")
        )
        is_single_chunk = tile["low"][0] == tile["high"][0]
        degrees = [
            counts[
                is_neighbour
                & (is_primary | is_primary[row])
                & (is_single_chunk | (chunk_ids != chunk_ids[row]))
            ].sum()
            for row, is_neighbour in enumerate(region.links)
        ]
        return pa.table({"node": tile["node"], "n_links": degrees})

    chunk_counts = regions.groupBy("pivot").agg(
        *aliased_columns(chunks=_chunk_count_sql("true", chunk_items))
    )
    chunked = salted_left_join(
        regions, chunk_counts, "pivot", salt_by="node"
    ).selectExpr("*", "pmod(xxhash64(node), chunks) AS chunk")
    tiles = _build_tiles(
        workspace.store(chunked), sets, partners="sequence(0L, chunks - 1)"
    )
    partial_degrees = tiles.applyInArrow(
        compute_tile_degrees, "node long, n_links long"
    )
    return partial_degrees.groupBy("node").agg(*aliased_columns(n_links="sum(n_links)"))


def _build_regions(
    sets: DataFrame, threshold_pct: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the cell assignments and the regions.

    For each edge, exactly one region contains both endpoints with at least one marked ``at_home``.
    """
    postings = with_leaders(prefix_postings(sets, threshold_pct, workspace), workspace)
    cells = workspace.store(_assign_cells(postings, sets, threshold_pct, workspace))
    replicas = workspace.store(
        _replicate_to_regions(postings, cells, sets, threshold_pct, workspace)
    )
    primaries = cells.selectExpr("* EXCEPT (centrality)", "true AS at_home")
    return cells, primaries.unionByName(replicas.selectExpr("*", "false AS at_home"))


def _radius(threshold_pct: int) -> str:
    return double_literal(1 - threshold_pct / 100 + TOLERANCE)


def _assign_cells(
    postings: DataFrame, sets: DataFrame, threshold_pct: int, workspace: Workspace
) -> DataFrame:
    """Assign each set to its nearest pivot, or to its nearest leader if no pivot is nearby."""
    candidates = postings.selectExpr(
        "node", "size", "leader.node AS other", "leader.centrality"
    )
    distances = workspace.store(compare(candidates.distinct(), sets, threshold_pct))
    is_nearby = f"distance <= 2 * {_radius(threshold_pct)}"
    non_pivots = distances.filter(f"node != other AND {is_nearby}").selectExpr(
        "node AS other", "true AS outranked"
    )
    sort_key = f"struct(outranked IS NOT NULL OR NOT {is_nearby}, distance, other)"
    return (
        salted_left_join(distances, non_pivots.distinct(), "other", salt_by="node")
        .groupBy("node", "size")
        .agg(
            *aliased_columns(
                cell=f"min_by(struct(distance, other AS pivot, centrality, linked), {sort_key})"
            )
        )
        .select("node", "size", "cell.*")
    )


def _replicate_to_regions(
    postings: DataFrame,
    cells: DataFrame,
    sets: DataFrame,
    threshold_pct: int,
    workspace: Workspace,
) -> DataFrame:
    """Replicate sets to the other regions in which they may have matches.

    For each pair of cells, only the one with the more central pivot receives replicas. This copies
    outliers to a cluster of near-duplicates instead of replicating the cluster itself.
    """
    assignments = cells.selectExpr(
        "node", "distance", "struct(centrality, pivot) AS home"
    )
    cell_postings = workspace.store(postings.drop("leader").join(assignments, "node"))
    cell_bounds = cell_postings.groupBy("item", *aliased_columns(host="home")).agg(
        *aliased_columns(
            ball="max(distance)", other_rest="max(rest)", other_size="min(size)"
        )
    )
    candidates = (
        salted_left_join(cell_postings, cell_bounds, "item", salt_by="node")
        .filter(f"host > home AND {candidate_pair_condition(threshold_pct)}")
        .groupBy("node", "size", *aliased_columns(other="host.pivot"))
        .agg(*aliased_columns(ball="max(ball)"))
    )
    return (
        compare(workspace.store(candidates), sets, threshold_pct)
        .filter(f"distance <= ball + {_radius(threshold_pct)}")
        .selectExpr("node", "size", "distance", "other AS pivot", "linked")
    )


def _chunk_count_sql(condition: str, chunk_items: int) -> str:
    return f"ceil(sum(if({condition}, size + {_SET_OVERHEAD}, 0)) / {chunk_items})"


def _assign_chunks(regions: DataFrame, chunk_items: int) -> DataFrame:
    """Hash-partition each region that has *open* sets (not linked to the pivot) into chunks.

    Open chunks are numbered before linked chunks.
    """
    chunk_counts = regions.groupBy("pivot").agg(
        *aliased_columns(
            open_chunks=_chunk_count_sql("NOT linked", chunk_items),
            linked_chunks=f"greatest({_chunk_count_sql('linked', chunk_items)}, 1)",
        )
    )
    return (
        salted_left_join(regions, chunk_counts, "pivot", salt_by="node")
        .filter("open_chunks > 0")
        .selectExpr(
            "*",
            """if(linked, open_chunks + pmod(xxhash64(node), linked_chunks),
                  pmod(xxhash64(node), open_chunks)) AS chunk""",
        )
    )


def _join_tiles(
    chunked: DataFrame, sets: DataFrame, threshold_pct: int, among_open: bool
) -> DataFrame:
    """Join each open chunk with all linked chunks and, if ``among_open``, all other open chunks."""

    def join_tile(tile: pa.Table) -> pa.Table:
        region = Region(*_flatten_items(tile), threshold_pct)
        nodes = tile["node"].to_numpy()
        region.connect(np.flatnonzero(tile["linked"].to_numpy()))
        initial_roots = np.unique(region.labels)
        region.join()
        return pa.table(
            {"node": nodes[initial_roots], "other": nodes[region.labels[initial_roots]]}
        )

    first_chunk = "0L" if among_open else "if(linked, 0L, open_chunks)"
    last_chunk = "open_chunks + if(linked, 0, linked_chunks) - 1"
    tiles = _build_tiles(
        chunked,
        sets,
        partners=f"array_remove(sequence({first_chunk}, {last_chunk}), chunk)",
    )
    return tiles.applyInArrow(join_tile, "node long, other long")


def _build_tiles(chunked: DataFrame, sets: DataFrame, partners: str) -> GroupedData:
    """Group sets into tiles, pairing each chunk with every chunk listed by ``partners``."""
    return (
        salted_merge_join(
            chunked, sets.select("node", "items", "count"), "node", salt_by="pivot"
        )
        .selectExpr("*", f"explode({partners}) AS partner")
        .selectExpr(
            "*", "least(chunk, partner) AS low", "greatest(chunk, partner) AS high"
        )
        .groupBy("pivot", "low", "high")
    )


def _flatten_items(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    items = tile["items"].combine_chunks()
    return items.flatten().to_numpy(), items.value_lengths().to_numpy()
