"""Attribute views and logged completions to offer receipts.

Both steps use windows partitioned by customer and offer. Events are deduplicated before that
shuffle, so a window has at most three rows per campaign hour regardless of customer activity.
Events already partitioned by customer have few duplicates, which the first window handles instead.
"""

from pyspark.sql import DataFrame

from promolens.functions.expressions import aliased_columns
from promolens.operators.catalogue import IS_ADVERT, Catalogue

RECEIPT_KEY = ["person", "offer_id", "time_rec"]

# Sort order within an hour: receipt, then view, then completion.
RECEIPT, VIEW, COMPLETION = 0, 1, 2
_STEP = f"CASE kind WHEN 'receipt' THEN {RECEIPT} WHEN 'view' THEN {VIEW} ELSE {COMPLETION} END"
_EVENT_WINDOW = "PARTITION BY person, offer_id ORDER BY time, step"
_CUMULATIVE_WINDOW = f"{_EVENT_WINDOW} ROWS UNBOUNDED PRECEDING"


def deduplicate_offer_events(events_df: DataFrame) -> DataFrame:
    """Deduplicate offer events, encoding the kind as ``step`` and the row count as ``copies``."""
    return (
        events_df.filter("kind != 'purchase'")
        .groupBy("person", "offer_id", "time", *aliased_columns(step=_STEP))
        .agg(*aliased_columns(copies="count(*)"))
    )


def link_views(events_df: DataFrame) -> DataFrame:
    """Deduplicate offer events and link each to the latest receipt at or before it.

    ``time_rec`` is the hour of that receipt. ``first_view`` flags a receipt's earliest view, and
    ``unviewed`` flags a receipt with no views. Every receipt therefore has exactly one row with
    either flag set.
    """
    return _assign_views_to_receipts(deduplicate_offer_events(events_df))


def _link_partitioned_views(events_df: DataFrame) -> DataFrame:
    """Link views like :func:`link_views`, using sort-based deduplication to avoid a hash aggregate.

    Keeps the last duplicate of a receipt, since only that row can be followed by its view.
    Duplicate views are also kept, since at most one of them is a ``first_view``.
    """
    is_duplicate = f"lead(time) OVER ({_EVENT_WINDOW}) <=> time AND lead(step) OVER ({_EVENT_WINDOW}) <=> step"
    offer_events_df = events_df.filter("kind != 'purchase'").selectExpr(
        "person", "offer_id", "time", f"{_STEP} AS step"
    )
    linked_df = _assign_views_to_receipts(
        offer_events_df, f"{is_duplicate} AS repeated"
    )
    return linked_df.filter(f"step = {VIEW} OR NOT repeated").drop("repeated")


def _assign_views_to_receipts(
    offer_events_df: DataFrame, *extra_exprs: str
) -> DataFrame:
    receipt_or_view = f"nullif(step, {COMPLETION})"
    previous_step = f"lag({receipt_or_view}) IGNORE NULLS OVER ({_EVENT_WINDOW})"
    next_step = f"lead({receipt_or_view}) IGNORE NULLS OVER ({_EVENT_WINDOW})"
    return offer_events_df.selectExpr(
        "*",
        f"max(if(step = {RECEIPT}, time, NULL)) OVER ({_CUMULATIVE_WINDOW}) AS time_rec",
        f"step = {VIEW} AND {previous_step} <=> {RECEIPT} AS first_view",
        f"step = {RECEIPT} AND NOT {next_step} <=> {VIEW} AS unviewed",
        *extra_exprs,
    )


def link_completions(linked_views_df: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return one row per receipt and one per completion, each linked to its match, if any.

    An offer's viewed receipts form a stack: a view pushes a receipt and a completion pops the
    latest. They share a duration, so if the latest has expired, all earlier ones have too. This
    reduces to bracket matching: pair each view with the next completion at the same depth, and
    credit the pair if the completion falls within the validity period.
    """
    depth_expr = (
        f"sum(CASE WHEN first_view THEN 1 WHEN step = {COMPLETION} THEN -1 ELSE 0 END)"
    )
    level_expr = f"if(unviewed, NULL, {depth_expr} OVER ({_CUMULATIVE_WINDOW}) + if(step = {COMPLETION}, 1, 0))"
    level_window = "OVER (PARTITION BY person, offer_id, level ORDER BY time, step)"
    paired_df = (
        linked_views_df.filter(f"first_view OR unviewed OR step = {COMPLETION}")
        .selectExpr(
            "*", f"{level_expr} AS level", f"step != {COMPLETION} AS is_receipt"
        )
        .selectExpr(
            "person",
            "offer_id",
            "is_receipt",
            f"if(is_receipt, time_rec, lag(time_rec) {level_window}) AS time_rec",
            f"if(is_receipt, if(first_view, time, NULL), lag(time) {level_window}) AS time_view",
            f"if(is_receipt, if(first_view, lead(time) {level_window}, NULL), time) AS time_comp",
        )
    )
    return catalogue.attach(
        paired_df, ["duration_h", f"{IS_ADVERT} AS is_advert"]
    ).selectExpr("*", "coalesce(time_comp <= time_rec + duration_h, false) AS credited")


def attribute_views(events_df: DataFrame) -> DataFrame:
    """Return one row per receipt with the hour of its first view, even if after expiry."""
    return (
        link_views(events_df)
        .filter("first_view OR unviewed")
        .selectExpr(*RECEIPT_KEY, "if(first_view, time, NULL) AS time_view")
        .selectExpr("*", "time_view - time_rec AS view_gap")
    )


def match_views_to_receipts(events_df: DataFrame) -> DataFrame:
    """Return every distinct view, not just the first, with its receipt and hours since receipt."""
    return (
        link_views(events_df)
        .filter(f"step = {VIEW}")
        .selectExpr(
            "person",
            "offer_id",
            "time AS time_view",
            "time_rec",
            "time - time_rec AS view_gap",
            "first_view",
        )
    )


def attribute_completions(events_df: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return one row per distinct completion with its credited receipt, or nulls if it has none."""
    return (
        link_completions(link_views(events_df), catalogue)
        .filter("NOT is_receipt")
        .selectExpr(
            "person",
            "offer_id",
            "time_comp",
            "if(credited, time_rec, NULL) AS time_rec",
            "if(credited, time_view, NULL) AS time_view",
        )
    )


def attribute_receipts(
    events_df: DataFrame, catalogue: Catalogue, gathered: bool = False
) -> DataFrame:
    """Return one row per receipt with its first view and credited completion.

    ``open_until`` is the expiry time of a viewed advertisement with no credited logged completion,
    and null for all other receipts. Set ``gathered`` if the events are already partitioned by
    customer and those of high-volume accounts are deduplicated.
    """
    is_open_advert = "is_advert AND time_view IS NOT NULL AND NOT credited"
    linked_df = (
        _link_partitioned_views(events_df) if gathered else link_views(events_df)
    )
    return (
        link_completions(linked_df, catalogue)
        .filter("is_receipt")
        .selectExpr(
            *RECEIPT_KEY,
            "time_view",
            "if(credited, time_comp, NULL) AS time_comp",
            f"if({is_open_advert}, time_rec + duration_h, NULL) AS open_until",
        )
    )
