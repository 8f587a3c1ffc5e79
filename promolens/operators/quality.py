"""Data quality checks for the assumptions that attribution makes about the event log."""

from pyspark.sql import DataFrame

from promolens.functions.expressions import aliased_columns
from promolens.functions.frames import literal_table, combine_aggregates
from promolens.operators.attribution import (
    COMPLETION,
    RECEIPT,
    VIEW,
    deduplicate_offer_events,
    link_views,
)
from promolens.operators.events import KINDS

# Maps each rule to the (expected, actual) counts that must match in a valid log.
_INVARIANT_RULES = {
    "one_row_per_receipt": ("logged_receipts", "receipts"),
    "every_view_attributed": ("logged_views", "views"),
    "completion_credited_once": ("credited", "credited_distinct"),
    "completion_has_purchase": ("credited", "with_purchase"),
    "completion_purchase_unique": ("credited", "without_rival_purchase"),
}


class InvariantViolationError(ValueError):
    """Raised in strict mode when the event log violates attribution invariants."""

    def __init__(self, rules: list[str]):
        super().__init__(f"The event log breaks these rules: {', '.join(rules)}")
        self.rules = rules


def funnel_invariants(events: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return one row per rule with ``expected`` and ``actual`` counts and whether they match."""
    log_totals = events.filter("kind != 'purchase'").agg(
        *aliased_columns(
            logged_receipts="count_if(kind = 'receipt')",
            logged_views="count_if(kind = 'view')",
        )
    )
    per_completion = (
        timeline.filter("is_receipt")
        .groupBy(
            "person",
            "offer_id",
            *aliased_columns(completion="if(logged, time_comp, NULL)"),
        )
        .agg(
            *aliased_columns(
                receipts="count(*)",
                views="count(time_view)",
                purchases="max(purchases)",
            )
        )
    )

    def count_credited(condition: str = "true") -> str:
        return f"sum(receipts) FILTER (WHERE completion IS NOT NULL AND {condition})"

    funnel_totals = per_completion.agg(
        *aliased_columns(
            receipts="sum(receipts)",
            views="sum(views)",
            credited=count_credited(),
            credited_distinct="count(completion)",
            with_purchase=count_credited("purchases >= 1"),
            without_rival_purchase=count_credited("purchases <= 1"),
        )
    )
    stack_args = ", ".join(
        f"'{name}', coalesce({expected}, 0), coalesce({actual}, 0)"
        for name, (expected, actual) in _INVARIANT_RULES.items()
    )
    return (
        combine_aggregates(log_totals, funnel_totals)
        .selectExpr(
            f"stack({len(_INVARIANT_RULES)}, {stack_args}) AS (rule_name, expected, actual)"
        )
        .selectExpr("*", "expected = actual AS ok")
    )


def enforce_invariants(invariants: DataFrame) -> None:
    """Raise :class:`InvariantViolationError` listing the failed rules, if there are any."""
    failed_rules = sorted(row.rule_name for row in invariants.collect() if not row.ok)
    if failed_rules:
        raise InvariantViolationError(failed_rules)


def _build_violation_rows(
    df: DataFrame, time_col: str, **count_exprs: str
) -> DataFrame:
    stack_args = ", ".join(
        f"'{violation}', bigint({count})" for violation, count in count_exprs.items()
    )
    stack_expr = f"stack({len(count_exprs)}, {stack_args}) AS (problem, n)"
    return (
        df.selectExpr("person", "offer_id", f"{time_col} AS time", stack_expr)
        .filter("n > 0")
        .select("problem", "person", "offer_id", "time", "n")
    )


def funnel_violations(events: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return the events that violate the rules; ``n`` is the number of extra or missing rows."""
    log_violations = _build_violation_rows(
        link_views(events),
        "time",
        repeated_receipt=f"if(step = {RECEIPT}, copies - 1, 0)",
        repeated_view=f"if(step = {VIEW}, copies - 1, 0)",
        view_without_receipt=f"step = {VIEW} AND time_rec IS NULL",
        second_view=f"step = {VIEW} AND time_rec IS NOT NULL AND NOT first_view",
    )
    completion_violations = _build_violation_rows(
        timeline.filter("logged"),
        "time_comp",
        no_purchase="purchases = 0",
        several_purchases="purchases - 1",
    )
    return log_violations.unionByName(completion_violations)


def funnel_counts(events: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return a single row of input and attributed counts for each attribution stage.

    ``ambiguous_views`` counts the extra rows that a naive join of views to receipts would produce.
    """
    steps = {"receipts": RECEIPT, "views": VIEW, "completions": COMPLETION}
    input_counts = (
        deduplicate_offer_events(events)
        .groupBy("person", "offer_id")
        .agg(
            *aliased_columns(
                **{name: f"count_if(step = {step})" for name, step in steps.items()}
            )
        )
        .agg(
            *aliased_columns(
                **{name: f"coalesce(sum({name}), 0)" for name in steps},
                ambiguous_views="coalesce(sum(views * greatest(receipts - 1, 0)), 0)",
            )
        )
    )

    def sum_hourly_rows(count_expr: str) -> str:
        return f"coalesce(sum({count_expr}) FILTER (WHERE NOT is_receipt), 0)"

    attribution_metrics = {
        "attributed_views": "count(time_view)",
        "credited_completions": "count_if(logged)",
        "unattached_purchases": sum_hourly_rows("purchases - least(offers_served, 1)"),
        "informational_conversions": "count_if(NOT logged AND time_trans IS NOT NULL)",
        "receipts_with_purchase": "count(time_trans)",
        "organic": sum_hourly_rows("organic_purchases"),
    }
    attributed_counts = timeline.agg(
        *aliased_columns(purchases=sum_hourly_rows("purchases"), **attribution_metrics)
    )
    counts = combine_aggregates(input_counts, attributed_counts)
    return counts.select(*steps, "purchases", "ambiguous_views", *attribution_metrics)


def duplicate_event_keys(events: DataFrame) -> DataFrame:
    """Count duplicate keys per event kind. Purchases are keyed by customer and hour."""
    per_key = events.groupBy("kind", "person", "offer_id", "time").agg(
        *aliased_columns(copies="count(*)")
    )
    zero_count_rows = [{"kind": kind, "copies": 0} for kind in KINDS]
    all_kinds = literal_table(
        events.sparkSession, zero_count_rows, "kind STRING, copies BIGINT"
    )
    return (
        per_key.select("kind", "copies")
        .unionByName(all_kinds)
        .groupBy("kind")
        .agg(
            *aliased_columns(
                n_rows="sum(copies)",
                n_keys="count_if(copies > 0)",
                repeated_keys="count_if(copies > 1)",
                extra_rows="sum(greatest(copies - 1, 0))",
                max_rows="max(copies)",
            )
        )
    )


def payload_key_usage(event_log: DataFrame) -> DataFrame:
    """Count all values, and those longer than one character, per event name and payload key."""
    return (
        event_log.selectExpr("event", "explode(value) AS (payload_key, entry)")
        .groupBy("event", "payload_key")
        .agg(
            *aliased_columns(
                n_entries="count(*)", n_filled="count_if(length(entry) > 1)"
            )
        )
    )
