"""Estimate the effect of viewing an offer on spend, using propensity score matching."""

from pyspark.sql import DataFrame

from promolens.functions.expressions import HOURS_PER_DAY, indicator, aliased_columns
from promolens.models.design import CompletionDesign
from promolens.models.linear import LinearPredictor
from promolens.models.logistic import LogisticLearner
from promolens.operators.attribution import RECEIPT_KEY
from promolens.operators.catalogue import Catalogue
from promolens.operators.features import FEATURES, fill_zero_exprs
from promolens.sources.scratch import materialize

# Width of a matching stratum on the log-odds scale of the propensity score.
CALIPER = 0.1
_Z_95 = 1.96


def spend_in_offer_window(timeline: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return, per receipt, the customer's total spend after the receipt hour and up to expiry.

    Unlike the attributed amount, this does not depend on a view, so viewers and non-viewers can be
    compared. It is the difference in cumulative spend between the window's end and its start.
    """
    event_times = (
        "if(is_receipt, array(time_rec, floor(time_rec + duration_h)), array(hour))"
    )
    spend = "if(is_receipt, 0D, completion_spend + advert_spend + organic_spend)"
    return (
        catalogue.attach(timeline, ["duration_h"])
        .filter("NOT is_receipt OR duration_h >= 0")
        .selectExpr("*", f"posexplode({event_times}) AS (is_end, moment)")
        .selectExpr(
            "*", f"sum({spend}) OVER (PARTITION BY person ORDER BY moment) AS so_far"
        )
        .filter("is_receipt")
        .groupBy(*RECEIPT_KEY)
        .agg(*aliased_columns(spend="sum(if(is_end = 1, so_far, -so_far))"))
    )


def _with_propensity(receipts: DataFrame) -> DataFrame:
    predictor = LinearPredictor(0.5)
    if receipts.selectExpr("min(viewed) < max(viewed)").first()[0]:
        predictor = LogisticLearner().fit(
            receipts, CompletionDesign.of(receipts), "viewed"
        )
    return predictor.predict(receipts, "propensity")


def _summarize_strata(receipts: DataFrame, caliper: float) -> DataFrame:
    """Aggregate the treated (``seen``) and control (``unseen``) receipts in each stratum."""
    log_odds = "ln(greatest(propensity, 1e-12) / greatest(1 - propensity, 1e-12))"
    daily_purchases = f"num_purch_prior / (greatest(time_rec, 0) / {HOURS_PER_DAY} + 1)"
    mean = "(sum(weight * spend) / sum(weight))"
    sum_of_squares = f"""
        sum(pow(weight * spend, 2)) - 2 * {mean} * sum(weight * weight * spend)
        + {mean} * {mean} * sum(weight * weight)
    """
    summary = f"""
        struct(count(*) AS size, sum(weight) AS weight, {mean} AS spend,
               greatest({sum_of_squares}, 0D) / pow(sum(weight), 2) AS variance,
               sum(weight * propensity) / sum(weight) AS propensity)
    """
    stratum_key = (
        f"struct(floor({log_odds} / {caliper}D), floor(log2(1 + {daily_purchases})))"
    )
    return (
        receipts.groupBy("offer_id", "viewed", *aliased_columns(cell=stratum_key))
        .agg(*aliased_columns(summary=summary))
        .groupBy("offer_id", "cell")
        .agg(
            *aliased_columns(
                seen="first(summary) FILTER (WHERE viewed = 1)",
                unseen="first(summary) FILTER (WHERE viewed = 0)",
            )
        )
    )


def matched_view_effects(
    features: DataFrame, outcomes: DataFrame, caliper: float = CALIPER
) -> DataFrame:
    """Estimate, per offer, the extra offer-window spend of viewers over matched non-viewers.

    A logistic model of the twelve features scores each receipt's propensity to be viewed by expiry.
    Each offer's receipts are stratified into narrow bins of propensity and prior purchase rate, and
    every viewer is compared with the mean of all non-viewers in its stratum; no pairs are formed.
    Each customer has a total weight of 1 per offer, so a shared account cannot dominate.

    ``effect`` is the mean over the ``matched_viewers``, and ``naive_effect`` is the same difference
    without matching. ``propensity_gap`` should be far smaller than ``naive_propensity_gap``. The
    estimate is causal only if the features capture all confounders of viewing and spending.
    ``outcomes`` is the output of :func:`spend_in_offer_window`.
    """
    receipts = materialize(
        features.join(outcomes, RECEIPT_KEY).selectExpr(
            "offer_id",
            "time_rec",
            "num_purch_prior",
            "spend",
            *fill_zero_exprs(FEATURES),
            f"{indicator('time_view <= time_rec + duration_h')} AS viewed",
            "1 / count(*) OVER (PARTITION BY person, offer_id) AS weight",
        )
    )
    strata = _summarize_strata(_with_propensity(receipts), caliper).selectExpr(
        "*", "if(unseen IS NULL, NULL, seen.weight) AS matched"
    )

    def matched_mean_sql(expr: str) -> str:
        return f"sum(matched * ({expr})) / sum(matched)"

    def naive_difference_sql(field: str) -> str:
        groups = ("seen", "unseen")
        return " - ".join(
            f"sum({g}.weight * {g}.{field}) / sum({g}.weight)" for g in groups
        )

    effect = matched_mean_sql("seen.spend - unseen.spend")
    std_error = "sqrt(sum(matched * matched * (seen.variance + unseen.variance))) / sum(matched)"
    return strata.groupBy("offer_id").agg(
        *aliased_columns(
            viewers="coalesce(sum(seen.size), 0)",
            non_viewers="coalesce(sum(unseen.size), 0)",
            matched_viewers="coalesce(sum(seen.size) FILTER (WHERE matched IS NOT NULL), 0)",
            viewer_spend=matched_mean_sql("seen.spend"),
            matched_spend=matched_mean_sql("unseen.spend"),
            effect=effect,
            std_error=std_error,
            lower_bound=f"{effect} - {_Z_95} * {std_error}",
            upper_bound=f"{effect} + {_Z_95} * {std_error}",
            naive_effect=naive_difference_sql("spend"),
            propensity_gap=matched_mean_sql("seen.propensity - unseen.propensity"),
            naive_propensity_gap=naive_difference_sql("propensity"),
        )
    )
