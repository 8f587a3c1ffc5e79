"""Queries for exploring and profiling the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from promolens.functions.frames import union_all
from promolens.operators import exploration, sketches
from promolens.plans.campaign import Campaign
from promolens.sources.scratch import new_scratch_path
from promolens.sources.tables import read_input, save_table


def _read_inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    names = ("offers", "profiles", "offer_events")
    return {name: read_input(spark, folder, name) for name in names}


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of five rows per input table, as JSON strings."""
    return exploration.preview_tables(_read_inputs(spark, folder))


def profile_input_tables(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Return input table sizes, column types and null counts, and save a preview of each table."""
    tables = _read_inputs(spark, folder)
    output_folder = output_folder or new_scratch_path(spark, "input-profile")
    save_table(exploration.preview_tables(tables), f"{output_folder}/preview")
    return exploration.describe_tables(tables).select(
        "table_name", "column_name", "data_type", "n_rows", "n_cols", "n_null"
    )


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return value counts for offer types, genders, event names and offer IDs."""
    campaign = Campaign.read(spark, folder)
    return union_all(
        [
            exploration.category_counts(campaign.table("offers"), ["offer_type"]),
            exploration.category_counts(campaign.table("profiles"), ["gender"]),
            exploration.category_counts(campaign.parsed_log, ["event", "offer_id"]),
        ]
    )


def input_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return join date and event hour ranges, max channel count and any advertisement reward."""
    return exploration.input_ranges(*_read_inputs(spark, folder).values())


def demographic_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Return histograms of members' raw age and income by gender."""
    profiles = read_input(spark, folder, "profiles")
    return exploration.compute_grouped_histograms(
        profiles, ["age", "income"], by="gender"
    )


def control_group_size(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers who were and were never sent an offer, to check for a control group."""
    return exploration.control_group_size(
        read_input(spark, folder, "profiles"), read_input(spark, folder, "offer_events")
    )


def offer_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count event log rows by offer and event name."""
    campaign = Campaign.read(spark, folder)
    return exploration.offer_event_counts(campaign.parsed_log, campaign.catalogue)


def customer_timelines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full, ordered event history of each customer referenced in a request."""
    campaign = Campaign.read(spark, folder)
    customers = campaign.table("offer_requests").selectExpr("customer_id AS person")
    return exploration.customer_timelines(
        campaign.parsed_log, customers, campaign.catalogue
    )


def approx_offer_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many customers received, viewed and completed each offer, weekly and overall."""
    return sketches.approx_offer_reach(Campaign.read(spark, folder).events)
