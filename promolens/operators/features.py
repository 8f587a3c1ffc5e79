"""Model features: point-in-time per receipt for training, and over the full history for scoring."""

from pyspark.sql import DataFrame

from promolens.functions.expressions import indicator, aliased_columns, ratio_or_zero
from promolens.operators.attribution import RECEIPT_KEY
from promolens.operators.catalogue import OFFER_TERMS, Catalogue
from promolens.operators.profiles import GENDER_FLAGS, PROFILE_ATTRIBUTES
from promolens.settings import HORIZON_HOURS

HISTORY_FEATURES = [
    "freq_purch_prior",
    "avg_purch_amt_prior",
    "num_rec_prior",
    "percent_view_prior",
    "percent_comp_prior",
]
FEATURES = [*PROFILE_ATTRIBUTES, *HISTORY_FEATURES]


def fill_zero_exprs(columns: list[str]) -> list[str]:
    """Return SQL expressions that replace nulls with 0 in each column."""
    return [f"coalesce({name}, 0) AS {name}" for name in columns]


def _with_history(timeline: DataFrame) -> DataFrame:
    """Return receipts with running totals of the customer's prior activity.

    Each receipt is exploded into up to three events (sent, viewed, completed) and ordered with the
    hourly purchases. The totals include purchases in the same hour as the receipt, but exclude
    offer events in that hour.
    """
    window_prefix = (
        "PARTITION BY person ORDER BY moment RANGE BETWEEN UNBOUNDED PRECEDING AND"
    )
    inclusive_window = f"OVER ({window_prefix} CURRENT ROW)"
    exclusive_window = f"OVER ({window_prefix} 1 PRECEDING)"
    event_times = (
        "array(time_rec, time_view, time_comp, if(organic_purchases > 0, hour, NULL))"
    )
    return (
        timeline.selectExpr("*", f"posexplode({event_times}) AS (stage, moment)")
        .filter("moment IS NOT NULL")
        .selectExpr(
            "*",
            f"coalesce(sum(organic_purchases) {inclusive_window}, 0) AS num_purch_prior",
            f"sum(organic_spend) {inclusive_window} AS spend_prior",
            f"count_if(stage = 0) {exclusive_window} AS num_rec_prior",
            f"count_if(stage = 1) {exclusive_window} AS num_view_prior",
            f"count_if(stage = 2) {exclusive_window} AS num_comp_prior",
        )
        .filter("stage = 0")
    )


def receipt_features(
    timeline: DataFrame, catalogue: Catalogue, profiles: DataFrame
) -> DataFrame:
    """Build the analysis table: member receipts with outcome, attributes and point-in-time history.

    ``freq_purch_prior`` is in hours per organic purchase, and like the other history columns it is
    0 when there is no history.
    """
    receipts = _with_history(timeline).join(
        profiles.withColumnRenamed("id", "person"), "person"
    )
    return catalogue.attach(receipts).selectExpr(
        *RECEIPT_KEY,
        *OFFER_TERMS,
        "time_view",
        "time_comp",
        "time_trans",
        "coalesce(amount, 0) AS amount",
        *PROFILE_ATTRIBUTES,
        f"{ratio_or_zero('time_rec', 'num_purch_prior')} AS freq_purch_prior",
        f"{ratio_or_zero('spend_prior', 'num_purch_prior')} AS avg_purch_amt_prior",
        "num_rec_prior",
        f"{ratio_or_zero('num_view_prior', 'num_rec_prior')} AS percent_view_prior",
        f"{ratio_or_zero('num_comp_prior', 'num_rec_prior')} AS percent_comp_prior",
        "num_purch_prior",
        "num_view_prior",
        "num_comp_prior",
        f"{indicator('time_comp IS NOT NULL')} AS success",
    )


def customer_history(timeline: DataFrame) -> DataFrame:
    """Aggregate offer event counts, organic purchase count and mean organic spend per customer.

    ``timeline`` can be any DataFrame with the timeline columns. The mean is rounded to 10 decimal
    places so that floating-point summation order does not affect the models.
    """
    return timeline.groupBy("person").agg(
        *aliased_columns(
            received="count(time_rec)",
            viewed="count(time_view)",
            completed="count(time_comp)",
            purchases="coalesce(sum(organic_purchases), 0)",
            amount="round(try_divide(sum(organic_spend), sum(organic_purchases)), 10)",
        )
    )


def join_member_histories(profiles: DataFrame, history: DataFrame) -> DataFrame:
    """Left join cleaned profiles to :func:`customer_history`; members without events get nulls."""
    return profiles.withColumnRenamed("id", "person").join(history, "person", "left")


def customer_features(
    members: DataFrame, extra_tenure_days: int, horizon_hours: int = HORIZON_HOURS
) -> DataFrame:
    """Compute the twelve scoring features for each row of :func:`join_member_histories`.

    ``extra_tenure_days`` is the number of days from the cleaned profiles' tenure reference date to
    the scoring date.
    """
    return members.selectExpr(
        "person",
        *fill_zero_exprs(["age", "income", "null_info"]),
        f"coalesce(days_joined + {extra_tenure_days}, 0) AS days_joined",
        *GENDER_FLAGS,
        f"{ratio_or_zero(str(horizon_hours), 'purchases')} AS freq_purch_prior",
        "coalesce(amount, 0) AS avg_purch_amt_prior",
        "coalesce(received, 0) AS num_rec_prior",
        f"{ratio_or_zero('viewed', 'received')} AS percent_view_prior",
        f"{ratio_or_zero('completed', 'received')} AS percent_comp_prior",
    )
