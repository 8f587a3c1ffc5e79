"""Reconcile logged offer completions against qualifying purchases."""

from pyspark.sql import DataFrame

from promolens.functions.expressions import aliased_columns, period_index
from promolens.functions.frames import union_all
from promolens.operators.attribution import RECEIPT_KEY
from promolens.operators.catalogue import Catalogue

# Offer types that pay a reward once the minimum spend is reached.
REWARDED_TYPES = ("bogo", "discount")
_ROUNDING_TOLERANCE = 1e-6

# Replays each receipt's validity window hour by hour. ``spend`` is null in hours with no purchase.
_REWARD_REPLAY_SQL = f"""
    transform(receipts, r -> aggregate(
        filter(hours, h -> h.time BETWEEN r.time AND r.time + r.duration_h),
        named_struct(
            'offer_id', r.offer_id, 'time_rec', r.time, 'valid_spend', 0D,
            'time_earned', bigint(NULL), 'logged', CAST(array() AS ARRAY<BIGINT>)),
        (past, h) -> named_struct(
            'offer_id', r.offer_id, 'time_rec', r.time,
            'valid_spend', past.valid_spend + coalesce(h.spend, 0D),
            'time_earned', coalesce(
                past.time_earned,
                if(past.valid_spend + h.spend >= r.difficulty - {_ROUNDING_TOLERANCE}, h.time, NULL)),
            'logged', if(
                array_contains(h.completed, r.offer_id),
                array_append(past.logged, h.time),
                past.logged))))
"""
_RECONCILIATION_STATUS = """
    CASE WHEN time_earned = time_logged THEN 'confirmed'
         WHEN time_earned != time_logged THEN 'mistimed'
         WHEN time_earned IS NOT NULL THEN 'unlogged'
         WHEN time_logged IS NOT NULL THEN 'unearned'
         ELSE 'not_reached'
    END
"""


def _aggregate_hourly_activity(events: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Aggregate spend and the rewarded offers received and completed, per customer and hour."""
    offer_events = catalogue.attach(
        events.filter("kind IN ('receipt', 'completion')"),
        ["offer_type", "difficulty", "duration_h"],
        "inner",
    ).filter(f"offer_type IN {REWARDED_TYPES}")
    receipt_struct = "struct(offer_id, time, difficulty, duration_h)"
    return (
        union_all([offer_events, events.filter("kind = 'purchase'")])
        .groupBy("person", "time")
        .agg(
            *aliased_columns(
                spend="sum(amount)",
                received=f"collect_set({receipt_struct}) FILTER (WHERE kind = 'receipt')",
                completed="collect_set(offer_id) FILTER (WHERE kind = 'completion')",
            )
        )
    )


def audit_earned_rewards(events: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compare the earned and logged times for each receipt of a rewarded offer, viewed or not.

    ``valid_spend`` sums the purchases and refunds from the receipt's hour to its expiry, and
    ``time_earned`` is the first purchase hour that ends with the minimum spend reached; a later
    refund does not undo it. ``time_logged`` is that hour if it has a completion, or else the first
    completion in the validity window. A purchase or completion counts for every receipt that is
    valid at its hour. ``status`` is 'confirmed', 'mistimed', 'unlogged', 'unearned' or
    'not_reached'.

    Events are grouped into time buckets sized to the longest validity window, and each receipt is
    evaluated against its own bucket and the next. Array sizes are therefore bounded by the
    catalogue, regardless of the length or volume of a customer's history.
    """
    time_bucket = period_index("time", catalogue.validity_span)
    time_logged = (
        "if(array_contains(logged, time_earned), time_earned, array_min(logged))"
    )
    return (
        _aggregate_hourly_activity(events, catalogue)
        .selectExpr("*", f"explode(array({time_bucket} - 1, {time_bucket})) AS span")
        .groupBy("person", "span")
        .agg(
            *aliased_columns(
                receipts=f"flatten(collect_list(received) FILTER (WHERE span = {time_bucket}))",
                hours="sort_array(collect_list(struct(time, spend, completed)))",
            )
        )
        .selectExpr("person", f"inline({_REWARD_REPLAY_SQL})")
        .selectExpr(
            *RECEIPT_KEY, "valid_spend", "time_earned", f"{time_logged} AS time_logged"
        )
        .selectExpr("*", f"{_RECONCILIATION_STATUS} AS status")
    )
