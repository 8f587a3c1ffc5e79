"""Queries that attribute views, completions and purchases to receipts and validate the event log."""

from pyspark.sql import DataFrame, SparkSession

from promolens.operators import attribution, funnel, quality
from promolens.plans.campaign import Campaign
from promolens.plans.refresh import FunnelStore
from promolens.sources.scratch import new_scratch_path

SAVED_THROUGH_DAY = 20


def attribute_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return each receipt with its first attributed view."""
    return attribution.attribute_views(Campaign.read(spark, folder).events)


def nearest_receipt_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each view, including repeat views, with the hours since its matching receipt."""
    return attribution.match_views_to_receipts(Campaign.read(spark, folder).events)


def attribute_completions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged completion with the viewed, unexpired receipt it is attributed to."""
    campaign = Campaign.read(spark, folder)
    return attribution.attribute_completions(campaign.events, campaign.catalogue)


def completion_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Return each attributed completion with the purchase that triggered it."""
    return funnel.completion_purchases(Campaign.read(spark, folder).timeline)


def attribute_informational(spark: SparkSession, folder: str) -> DataFrame:
    """Return each viewed advertisement that has a later purchase attributed to it."""
    return funnel.get_advert_conversions(Campaign.read(spark, folder).timeline)


def offer_funnel(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Return one row per offer sent, with its attributed view, completion and purchase.

    With ``strict``, raise an error if the log violates any rule in :func:`funnel_invariants`.
    """
    campaign = Campaign.read(spark, folder, reuse_timeline=strict)
    if strict:
        quality.enforce_invariants(
            quality.funnel_invariants(campaign.events, campaign.timeline)
        )
    return funnel.offer_funnel(campaign.timeline, campaign.catalogue)


def refresh_funnel(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    saved_through_day: int = SAVED_THROUGH_DAY,
) -> DataFrame:
    """Save the funnel up to ``saved_through_day``, merge later loads and return the changes."""
    campaign = Campaign.read(spark, folder)
    log = campaign.table("offer_events")
    store = FunnelStore(
        spark, output_folder or new_scratch_path(spark, "funnel"), campaign.catalogue
    )
    store.merge_days(log, saved_through_day)
    previous_version = store.version()
    store.merge_days(log)
    return store.changes_since(previous_version)


def funnel_invariants(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Check the five attribution invariants; ``strict`` raises an error listing any that fail."""
    campaign = Campaign.read(spark, folder, reuse_timeline=strict)
    invariants = quality.funnel_invariants(campaign.events, campaign.timeline)
    if strict:
        quality.enforce_invariants(invariants)
    return invariants


def funnel_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events that violate attribution invariants so they can be fixed upstream."""
    campaign = Campaign.read(spark, folder)
    return quality.funnel_violations(campaign.events, campaign.timeline)


def funnel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the input and attributed events at each attribution stage."""
    campaign = Campaign.read(spark, folder)
    return quality.funnel_counts(campaign.events, campaign.timeline)


def duplicate_event_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate keys for each event type."""
    return quality.duplicate_event_keys(Campaign.read(spark, folder).events)


def payload_key_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the payload keys used by each event name to help detect new spelling variants."""
    return quality.payload_key_usage(Campaign.read(spark, folder).table("offer_events"))
