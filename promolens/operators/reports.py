"""Response and revenue reports per offer, channel, customer segment and day."""

from pyspark.sql import DataFrame

from promolens.functions.expressions import HOURS_PER_DAY, aliased_columns, period_index
from promolens.functions.frames import rank_offers
from promolens.operators.catalogue import CHANNELS, Catalogue
from promolens.operators.segments import explode_by_segment

_IN_CATALOGUE = "offer_type IS NOT NULL"


def success_by_offer(features: DataFrame) -> DataFrame:
    """Count sends per offer that were viewed and then completed in time, and rank ascending."""
    counts = (
        features.filter(_IN_CATALOGUE)
        .groupBy("offer_id", "offer_type")
        .agg(
            *aliased_columns(
                label="concat(left(offer_id, 4), offer_type)",
                receipts="count(*)",
                successes="sum(success)",
                failures="count(*) - sum(success)",
                success_rate="avg(success)",
            )
        )
    )
    return rank_offers(counts, "success_rank", "successes")


def revenue_by_offer(features: DataFrame) -> DataFrame:
    """Compute mean revenue per send, gross and net of the reward; uncompleted sends count as 0."""
    means = (
        features.filter(_IN_CATALOGUE)
        .groupBy("offer_id", "offer_type", "difficulty", "reward")
        .agg(
            *aliased_columns(
                mean_amount="avg(amount)",
                mean_prior_amount="avg(avg_purch_amt_prior)",
                net_amount="avg(amount) - reward",
            )
        )
    )
    return rank_offers(means, "amount_rank", "mean_amount")


def channel_response(features: DataFrame) -> DataFrame:
    """Compute view and success rates per offer type, with and without each channel."""
    count_exprs = {
        "receipts": "count(*)",
        "exposed": "count(time_view)",
        "successes": "sum(success)",
    }
    return (
        features.filter(_IN_CATALOGUE)
        .groupBy("offer_id", "offer_type", *CHANNELS)
        .agg(*aliased_columns(**count_exprs))
        .unpivot(["offer_type", *count_exprs], CHANNELS, "channel", "uses_channel")
        .groupBy("channel", "uses_channel", "offer_type")
        .agg(
            *aliased_columns(
                n_offers="count(*)", **{name: f"sum({name})" for name in count_exprs}
            )
        )
        .selectExpr(
            "*",
            "exposed / receipts AS view_rate",
            "successes / receipts AS success_rate",
        )
    )


def segment_response(features: DataFrame) -> DataFrame:
    """Compute success rate and mean spend on completion per customer segment and offer type."""
    per_customer = (
        explode_by_segment(features.filter(_IN_CATALOGUE))
        .groupBy("person", "segment", "offer_type")
        .agg(
            *aliased_columns(
                sent="count(*)",
                completed="sum(success)",
                spend="sum(amount) FILTER (WHERE success = 1)",
                above_minimum="sum(amount - difficulty) FILTER (WHERE success = 1)",
            )
        )
    )
    return per_customer.groupBy("segment", "offer_type").agg(
        *aliased_columns(
            receipts="sum(sent)",
            customers="count(*)",
            successes="sum(completed)",
            success_rate="sum(completed) / sum(sent)",
            mean_spend="try_divide(sum(spend), sum(completed))",
            mean_above_minimum="try_divide(sum(above_minimum), sum(completed))",
        )
    )


def revenue_reconciliation(timeline: DataFrame) -> DataFrame:
    """Report daily revenue by attribution source, and the amount per-offer reports double count."""
    return (
        timeline.filter("NOT is_receipt")
        .groupBy(*aliased_columns(campaign_day=period_index("hour", HOURS_PER_DAY)))
        .agg(
            *aliased_columns(
                purchases="sum(purchases)",
                revenue="sum(completion_spend + advert_spend + organic_spend)",
                completion_revenue="sum(completion_spend)",
                informational_revenue="sum(advert_spend)",
                organic_revenue="sum(organic_spend)",
                double_counted="sum(completion_spend * greatest(offers_served - 1, 0))",
            )
        )
    )


def wasted_rewards(completions: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Sum rewards paid for completions not attributed to a viewed receipt, per catalogue offer."""
    counts = (
        completions.groupBy("offer_id", "person")
        .agg(*aliased_columns(logged="count(*)", prompted="count(time_rec)"))
        .groupBy("offer_id")
        .agg(
            *aliased_columns(
                completions="sum(logged)",
                credited="sum(prompted)",
                uncredited="sum(logged - prompted)",
                customers_uncredited="count_if(logged > prompted)",
            )
        )
    )
    return (
        catalogue.offers.selectExpr("id AS offer_id", "reward")
        .join(counts, "offer_id", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "completions * reward AS rewards_paid",
            "uncredited * reward AS rewards_wasted",
            "try_divide(uncredited, completions) AS wasted_share",
        )
    )


def response_delays(timeline: DataFrame) -> DataFrame:
    """Summarise the hours from receipt to view and from view to completion, per offer.

    Exact percentiles are cheap here: they keep one counter per distinct number of hours.
    """
    stack_args = "'view', time_view - time_rec, 'completion', time_comp - time_view"
    return (
        timeline.selectExpr("offer_id", f"stack(2, {stack_args}) AS (stage, delay)")
        .filter("delay IS NOT NULL")
        .groupBy("offer_id", "stage")
        .agg(
            *aliased_columns(
                n="count(*)",
                mean_hours="avg(delay)",
                median_hours="percentile(delay, 0.5)",
                p90_hours="percentile(delay, 0.9)",
                max_hours="max(delay)",
            )
        )
    )
