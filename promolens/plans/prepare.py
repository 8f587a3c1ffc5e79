"""Transform the three raw inputs into the four prepared tables used by downstream jobs."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from promolens.functions.frames import literal_table, run_concurrently
from promolens.operators.exploration import describe_tables
from promolens.operators.quality import funnel_invariants, enforce_invariants
from promolens.plans.campaign import Campaign, CampaignTables, SavedCampaign

logger = logging.getLogger(__name__)


def save_tables(campaign: CampaignTables, target: SavedCampaign) -> None:
    """Write the prepared tables, skipping any that a previous run completed."""

    def build_tenure_table() -> DataFrame:
        tenure_date = campaign.tenure_date
        return literal_table(
            target.spark,
            [{"measured_on": tenure_date and str(tenure_date)}],
            target.tenure.schema,
        )

    builders = {
        target.tables["receipt_features"]: lambda: campaign.stored_features,
        target.tables["organic_purchases"]: lambda: campaign.organic_purchases,
        target.tables["clean_profiles"]: lambda: campaign.clean_profiles,
        target.tables["clean_offers"]: lambda: campaign.catalogue.offers,
        target.saved_members: lambda: campaign.members.sortWithinPartitions("person"),
        target.saved_lift: lambda: campaign.lift,
        target.tenure: build_tenure_table,
    }
    missing = {
        table: build() for table, build in builders.items() if not table.exists()
    }
    run_concurrently(
        target.spark, [partial(table.write, df) for table, df in missing.items()]
    )


def prepare_campaign_data(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    strict: bool = False,
    extension: str = "json",
) -> SavedCampaign:
    """Validate the log; save cleaned offers and profiles, receipt features and organic purchases.

    Member histories and the lift table are also saved, so serving avoids the two large tables.
    Invariant violations are logged and saved as a report; with ``strict`` they fail the job before
    any of the four tables is written. A rerun with the same output folder writes only the missing
    tables, so new input requires a new output folder.
    """
    campaign = Campaign.read(spark, input_folder, extension, reuse_timeline=True)
    target = SavedCampaign(spark, output_folder)
    rules = target.invariants.ensure(
        lambda: funnel_invariants(campaign.events, campaign.timeline)
    )
    for rule in rules.collect():
        level = logging.INFO if rule.ok else logging.WARNING
        logger.log(
            level,
            "%s: expected %d, found %d",
            rule.rule_name,
            rule.expected,
            rule.actual,
        )
    if strict:
        enforce_invariants(rules)
    save_tables(campaign, target)
    return target


def compute_control_totals(campaign: SavedCampaign) -> DataFrame:
    """Read back the four saved tables and return each column's row count, null count and sum."""
    column_stats = describe_tables(
        {name: table.read() for name, table in campaign.tables.items()}
    )
    return column_stats.select("table_name", "column_name", "n_rows", "n_null", "total")
