"""Aggregate member spend by exposure state: no offer, unviewed offer or viewed offer."""

from pyspark.sql import DataFrame

from promolens.functions.expressions import HOURS_PER_DAY, aliased_columns
from promolens.functions.frames import union_all
from promolens.operators.attribution import attribute_views
from promolens.operators.catalogue import Catalogue
from promolens.operators.segments import SEGMENTS, explode_by_segment
from promolens.settings import HORIZON_HOURS

# Accounts averaging more daily purchases than this are treated as shared point-of-sale accounts.
MAX_DAILY_PURCHASES = 10.0

_CUSTOMER_WINDOW = "OVER (PARTITION BY person ORDER BY hour)"
_EXPOSURE_STATE = f"""
    CASE WHEN sum(viewed) {_CUSTOMER_WINDOW} > 0 THEN 'viewed'
         WHEN sum(held) {_CUSTOMER_WINDOW} > 0 THEN 'unviewed'
         ELSE 'no_offer'
    END
"""


def _compute_active_offer_deltas(
    events_df: DataFrame, catalogue: Catalogue, last_hour: int
) -> DataFrame:
    """Return the changes to each customer's ``held`` and ``viewed`` active offer counts by hour."""
    return (
        catalogue.attach(attribute_views(events_df), ["duration_h"], "inner")
        .selectExpr(
            "person",
            f"floor(least(time_rec + duration_h, {last_hour})) + 1 AS stop",
            "stack(2, time_rec, 1, 0, time_view, 0, 1) AS (start, held, viewed)",
        )
        .filter("start < stop AND stop > 0")
        .selectExpr(
            "person",
            """stack(2, greatest(start, 0), held, viewed, stop, -held, -viewed)
               AS (hour, held, viewed)""",
        )
    )


def aggregate_by_exposure_state(
    events_df: DataFrame,
    catalogue: Catalogue,
    profiles_df: DataFrame,
    last_hour: int = HORIZON_HOURS,
) -> DataFrame:
    """Return each cleaned profile with its ``hours``, ``purchases`` and ``revenue`` per ``state``.

    Each hour from 0 to ``last_hour`` is 'viewed' between an offer's view and expiry, even if
    completed; otherwise 'unviewed' between receipt and expiry; otherwise 'no_offer'. Offers missing
    from the catalogue are ignored. The timeline is sparse: each row also covers the idle hours
    until the next one, so cost scales with the event count rather than members times hours.
    """
    members_df = profiles_df.withColumnRenamed("id", "person")
    hourly_purchases_df = (
        events_df.filter(f"kind = 'purchase' AND time BETWEEN 0 AND {last_hour}")
        .groupBy("person", *aliased_columns(hour="time"))
        .agg(*aliased_columns(purchases="count(*)", revenue="sum(amount)"))
    )
    timeline_dfs = [
        members_df.selectExpr("person", "0L AS hour"),
        _compute_active_offer_deltas(events_df, catalogue, last_hour),
        hourly_purchases_df,
    ]
    duration_expr = f"lead(hour, 1, {last_hour + 1}L) {_CUSTOMER_WINDOW} - hour"
    agg_exprs = {
        name: f"coalesce(sum({name}), 0)" for name in ("hours", "purchases", "revenue")
    }
    return (
        union_all(timeline_dfs)
        .selectExpr("*", f"{_EXPOSURE_STATE} AS state", f"{duration_expr} AS hours")
        .groupBy("person", "state")
        .agg(*aliased_columns(**agg_exprs))
        .filter("hours > 0")
        .join(members_df, "person")
    )


def spend_between_offers(
    exposure_df: DataFrame, max_daily_purchases: float = MAX_DAILY_PURCHASES
) -> DataFrame:
    """Compute daily spend per member in each exposure state, by segment and for 'all'.

    Takes the output of :func:`aggregate_by_exposure_state`. Shared accounts, those above
    ``max_daily_purchases``, are excluded: they always have active offers, and their revenue would
    dominate member spend in that state.
    """
    customer_window = "OVER (PARTITION BY person)"
    daily_purchases = f"{HOURS_PER_DAY} * sum(purchases) {customer_window} / sum(hours) {customer_window}"
    personal_accounts_df = exposure_df.selectExpr(
        "*", f"{daily_purchases} AS daily_purchases"
    ).filter(f"daily_purchases <= {max_daily_purchases}")
    return (
        explode_by_segment(personal_accounts_df, {"all": "true", **SEGMENTS})
        .groupBy("segment", "state")
        .agg(
            *aliased_columns(
                members="count(*)",
                hours="sum(hours)",
                purchases="sum(purchases)",
                revenue="sum(revenue)",
                daily_spend=f"{HOURS_PER_DAY} * sum(revenue) / sum(hours)",
            )
        )
    )
