"""Queries that report offer performance, overall and by customer segment."""

from pyspark.sql import DataFrame, SparkSession

from promolens.models import matching
from promolens.operators import balance, exposure, lift, reports, rewards, sketches
from promolens.operators.attribution import attribute_completions
from promolens.plans.campaign import Campaign
from promolens.settings import HORIZON_HOURS, SEED


def offer_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Rank offers by expected net revenue uplift over their viewers' prior spend."""
    return lift.offer_lift(Campaign.read(spark, folder).features)


def offer_lift_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each offer's viewers with their prior purchase rate, spend and purchase interval."""
    return lift.offer_lift_deltas(Campaign.read(spark, folder).features)


def lift_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Rank offers by lift within each gender, income and tenure segment."""
    return lift.lift_by_segment(Campaign.read(spark, folder).features)


def lift_by_send_week(
    spark: SparkSession, folder: str, horizon_hours: int = HORIZON_HOURS
) -> DataFrame:
    """Rank offers by lift per send week, and report the sends that are still open."""
    return lift.lift_by_send_week(Campaign.read(spark, folder).features, horizon_hours)


def lift_standard_errors(
    spark: SparkSession, folder: str, seed: int = SEED
) -> DataFrame:
    """Estimate the bootstrap standard error of each offer's expected uplift."""
    return lift.lift_standard_errors(Campaign.read(spark, folder).features, seed=seed)


def matched_view_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how viewing each offer affects spend by matching viewers to similar non-viewers."""
    campaign = Campaign.read(spark, folder, reuse_timeline=True)
    outcomes = matching.spend_in_offer_window(campaign.timeline, campaign.catalogue)
    return matching.matched_view_effects(campaign.features, outcomes)


def success_by_offer(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sends of each offer that were viewed and then completed before expiry."""
    return reports.success_by_offer(Campaign.read(spark, folder).features)


def revenue_by_offer(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each offer's mean revenue per send with its reward and recipients' prior spend."""
    return reports.revenue_by_offer(Campaign.read(spark, folder).features)


def channel_response(spark: SparkSession, folder: str) -> DataFrame:
    """Compute view and success rates for offers sent with and without each channel."""
    return reports.channel_response(Campaign.read(spark, folder).features)


def segment_response(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise response and spend by customer segment and offer type."""
    return reports.segment_response(Campaign.read(spark, folder).features)


def response_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise time to view and time to complete for each offer."""
    return reports.response_delays(Campaign.read(spark, folder).timeline)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Split daily revenue into offer-driven and organic, and show offer report double counting."""
    return reports.revenue_reconciliation(Campaign.read(spark, folder).timeline)


def wasted_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """Report the rewards paid for completions not attributed to a viewed offer."""
    campaign = Campaign.read(spark, folder)
    completions = attribute_completions(campaign.events, campaign.catalogue)
    return reports.wasted_rewards(completions, campaign.catalogue)


def audit_earned_rewards(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the time purchases qualified for each reward with the logged completion time."""
    campaign = Campaign.read(spark, folder)
    return rewards.audit_earned_rewards(campaign.events, campaign.catalogue)


def spend_between_offers(
    spark: SparkSession,
    folder: str,
    last_hour: int = HORIZON_HOURS,
    max_daily_purchases: float = exposure.MAX_DAILY_PURCHASES,
) -> DataFrame:
    """Compute daily spend by customer segment and exposure state (no offer, unviewed, viewed)."""
    campaign = Campaign.read(spark, folder)
    exposure_states = exposure.aggregate_by_exposure_state(
        campaign.events, campaign.catalogue, campaign.clean_profiles, last_hour
    )
    return exposure.spend_between_offers(exposure_states, max_daily_purchases)


def treatment_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute standardised differences between each offer's recipients and all others."""
    return balance.treatment_balance(Campaign.read(spark, folder).features)


def offer_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare offer performance for customers with and without other active offers."""
    campaign = Campaign.read(spark, folder)
    return balance.offer_overlap(campaign.timeline, campaign.catalogue)


def covariate_density_by_offer(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the densities of eight covariates among each offer's recipients."""
    return balance.covariate_density_by_offer(
        Campaign.read(spark, folder).stored_features
    )


def spend_density_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the density of spend per offer within each customer segment."""
    return balance.spend_density_by_segment(
        Campaign.read(spark, folder).stored_features
    )


def approx_spend_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate spend percentiles for choosing outlier cutoffs."""
    campaign = Campaign.read(spark, folder, reuse_timeline=True)
    return sketches.approx_spend_cutoffs(campaign.features, campaign.organic_purchases)
