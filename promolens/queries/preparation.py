"""Queries that ingest and clean the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from promolens.operators import exploration
from promolens.plans import ingest
from promolens.plans.campaign import Campaign, SavedCampaign
from promolens.sources.scratch import new_scratch_path
from promolens.sources.tables import read_input


def _save_csv(df: DataFrame, name: str, output_folder: str | None) -> DataFrame:
    spark = df.sparkSession
    saved_campaign = SavedCampaign(
        spark, output_folder or new_scratch_path(spark, name)
    )
    return saved_campaign.tables[name].write(df)


def clean_offers(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Convert offer durations to hours, add one flag per channel, and save as CSV."""
    return _save_csv(
        Campaign.read(spark, folder).catalogue.offers, "clean_offers", output_folder
    )


def clean_profiles(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Flag and impute missing profile values, add tenure and gender flags, and save as CSV."""
    return _save_csv(
        Campaign.read(spark, folder).clean_profiles, "clean_profiles", output_folder
    )


def receipt_features(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Build the outcome and member history features for each offer receipt, and save as CSV."""
    return _save_csv(
        Campaign.read(spark, folder).features, "receipt_features", output_folder
    )


def organic_purchases(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Return the purchases not attributed to any offer, and save them as CSV."""
    purchases = Campaign.read(spark, folder).organic_purchases
    return _save_csv(purchases, "organic_purchases", output_folder)


def parse_event_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each event's payload into a single offer id and a numeric amount."""
    return Campaign.read(spark, folder).parsed_log.drop("value")


def split_event_log(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Split the log into receipts, views, completions, purchases and invalid rows; save each."""
    output_folder = output_folder or new_scratch_path(spark, "split-log")
    return ingest.split_event_log(
        Campaign.read(spark, folder).parsed_log, output_folder
    )


def events_with_offer_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join events with offer terms, keeping offers that have no events."""
    campaign = Campaign.read(spark, folder)
    return exploration.events_with_offer_terms(campaign.parsed_log, campaign.catalogue)


def ingest_event_lines(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Return each event line's status; save valid lines as typed rows and quarantine the rest."""
    output_folder = output_folder or new_scratch_path(spark, "event-lines")
    return ingest.ingest_event_lines(
        read_input(spark, folder, "event_lines"), output_folder
    )


def ingest_profile_lines(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Return each profile line's status; save valid lines as typed rows and quarantine the rest."""
    output_folder = output_folder or new_scratch_path(spark, "profile-lines")
    return ingest.ingest_profile_lines(
        read_input(spark, folder, "profile_lines"), output_folder
    )


def upsert_profiles(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Upsert raw profile lines into a stored copy of the profiles; return it with change status."""
    return ingest.upsert_profiles(
        read_input(spark, folder, "profile_lines"),
        output_folder or new_scratch_path(spark, "profiles"),
        initial=read_input(spark, folder, "profiles"),
    )
