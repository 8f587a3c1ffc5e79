"""An inverted index of the few items by which similar sets are certain to meet.

Sets are rows of a unique ``node`` and an array of distinct ``items``. Two are *linked* when their
intersection is at least ``percent`` of their union. Only built-in functions are used.
"""

from pyspark.sql import DataFrame

from promolens.functions.expressions import aliased_columns
from promolens.functions.skew import salted_left_join
from promolens.llm.joins import salted_merge_join
from promolens.llm.workspace import Workspace

MIN_PERCENT = 80

_PAIRS_PER_SLICE = 1_000


def validate_percent(percent: int) -> None:
    """Refuse a threshold at which sets without a common item would link."""
    if not 0 < percent <= 100:
        raise ValueError(
            f"The similarity must be above 0 and at most 100 percent, not {percent}."
        )


def prefix_postings(sets: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """The items that can be the rarest one which a set shares with a linked set.

    With items ordered by their frequency in all sets, ``rest`` counts an item and those after it,
    and so bounds the overlap. Boilerplate comes last and stays out of the index. ``centrality``,
    the mean frequency of a set's items, is greatest for the original among edited copies.
    """
    items = sets.selectExpr("node", "bigint(size(items)) AS size", "items").selectExpr(
        "node", "size", "explode(items) AS item"
    )
    shared = work.store(items.groupBy("item").count().filter("count > 1"))
    return (
        salted_merge_join(items, shared, "item", salt_by="node", counts=shared)
        .filter("count IS NOT NULL")
        .selectExpr(
            "item",
            "node",
            "size",
            "bigint(row_number() OVER (PARTITION BY node ORDER BY count DESC, item)) AS rest",
            "sum(count) OVER (PARTITION BY node) / size AS centrality",
        )
        .filter(f"100 * rest >= {percent} * size")
    )


def with_leaders(postings: DataFrame, work: Workspace) -> DataFrame:
    """Store the postings of items that several sets post, each with its item's ``leader``.

    That is the ``centrality`` and ``node`` of the most central set among them.
    """
    postings = work.store(postings)
    leaders = (
        postings.groupBy("item")
        .agg(
            *aliased_columns(leader="max(struct(centrality, node))", members="count(*)")
        )
        .filter("members > 1")
        .drop("members")
    )
    led = salted_left_join(postings.drop("centrality"), leaders, "item", salt_by="node")
    return work.store(led.filter("leader IS NOT NULL"))


def candidate_pair_condition(percent: int) -> str:
    """SQL that prunes two postings of an item, the second one's columns starting ``other_``."""
    return f"(100 + {percent}) * least(rest, other_rest) >= {percent} * (size + other_size)"


def compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add the Jaccard ``distance`` and ``linked`` to pairs of ``node`` and a hot ``other``."""
    others = sets.selectExpr("node AS other", "items AS other_items")
    return (
        salted_merge_join(
            pairs, others, "other", salt_by="node", rows_per_slice=_PAIRS_PER_SLICE
        )
        .join(sets.select("node", "items"), "node")
        .selectExpr(
            *pairs.columns,
            "bigint(size(array_intersect(items, other_items))) AS common",
            "bigint(size(items)) + size(other_items) AS total",
        )
        .selectExpr(
            *pairs.columns,
            "1 - common / (total - common) AS distance",
            f"100 * common >= {percent} * (total - common) AS linked",
        )
    )
