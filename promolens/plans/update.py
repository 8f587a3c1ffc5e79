"""Incrementally update a study's tables and lift report from batches of raw lines.

Each state of the study is stored as a version of its folder, containing:

- ``tables`` and ``offer_lift``: full snapshots of the prepared tables (gzipped CSV) and lift report;
- ``profiles``: the profiles before cleaning, used to recompute means and tenure;
- ``events``: the valid events that this version appended to the log;
- ``quarantine`` and ``changes``: the rejected records and change report of an applied batch.

A version is committed only once fully written, so an interrupted run leaves the previous one active.
"""

import logging
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from promolens.functions.expressions import aliased_columns
from promolens.functions.frames import run_concurrently, union_all
from promolens.functions.skew import KeyLoad, anti_join, semi_join
from promolens.operators.attribution import RECEIPT_KEY
from promolens.operators.catalogue import Catalogue
from promolens.operators.events import (
    EVENTS_SCHEMA,
    get_invalid_events,
    get_valid_events,
)
from promolens.operators.features import customer_history, receipt_features
from promolens.operators.funnel import OUTCOME_COLUMNS
from promolens.operators.profiles import (
    PROFILE_ATTRIBUTES,
    clean_profiles,
    get_latest_join_date,
    merge_profiles,
)
from promolens.operators.timeline import build_timeline, organic_purchases
from promolens.plans.campaign import Campaign, CampaignTables, SavedCampaign
from promolens.plans.ingest import get_quarantined_lines
from promolens.plans.prepare import save_tables
from promolens.sources.json_lines import parse_event_lines, parse_profile_lines
from promolens.sources.schemas import OFFER_LIFT, PROFILES
from promolens.sources.scratch import materialize
from promolens.sources.tables import CsvTable, Version, VersionStore

logger = logging.getLogger(__name__)


class _UpdatedCampaign(CampaignTables):
    """Saved tables with attribution recomputed only for ``affected_customers``."""

    def __init__(
        self,
        saved: SavedCampaign,
        profiles: DataFrame,
        log: DataFrame,
        affected_customers: DataFrame,
    ):
        super().__init__(saved.spark)
        self._saved = saved
        self._profiles = profiles
        self._touched = affected_customers
        self._events = materialize(
            semi_join(log, affected_customers, salt_by="time, amount")
        )
        self._load = KeyLoad.of(self._events, "person")
        self._timeline = materialize(
            build_timeline(self._events, saved.catalogue, self._load)
        )

    @property
    def catalogue(self) -> Catalogue:
        return self._saved.catalogue

    @cached_property
    def clean_profiles(self) -> DataFrame:
        return clean_profiles(self._profiles)

    @cached_property
    def tenure_date(self) -> date | None:
        return get_latest_join_date(self._profiles)

    @cached_property
    def features(self) -> DataFrame:
        # Imputed means and tenure change globally, so rejoin profiles to unaffected receipts too.
        unaffected = anti_join(
            self._saved.stored_features, self._touched, salt_by="time_rec"
        )
        members = self.clean_profiles.withColumnRenamed("id", "person")
        timeline = self._load.gather(self._timeline)
        recomputed = receipt_features(timeline, self.catalogue, self.clean_profiles)
        return recomputed.unionByName(
            unaffected.drop(*PROFILE_ATTRIBUTES).join(members, "person")
        )

    @cached_property
    def organic_purchases(self) -> DataFrame:
        unaffected = anti_join(
            self._saved.organic_purchases, self._touched, "time_trans, amount"
        )
        recomputed = organic_purchases(
            self._timeline, self._events, self.catalogue, self._load
        )
        return recomputed.unionByName(unaffected)

    @cached_property
    def history(self) -> DataFrame:
        unaffected = self._saved.history.join(self._touched, "person", "left_anti")
        return customer_history(self._timeline).unionByName(unaffected)


class SavedStudy:
    """A versioned study updated in batches. Only one job should write to its folder at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.versions = VersionStore(spark, folder)

    def tables(self) -> SavedCampaign:
        """Return the latest prepared tables and lift report for training and serving."""
        return self._tables_of(self.versions.latest())

    def begin(self, campaign: Campaign) -> None:
        """Save a campaign as the initial version, unless a committed version already exists."""
        if not self.versions.finished():
            with self.versions.publish() as version:
                _write_tables(
                    version, events=campaign.events, profiles=campaign.table("profiles")
                )
                self._save_tables(campaign, version)

    def apply(
        self, event_lines: DataFrame, profile_lines: DataFrame, name: str | None = None
    ) -> DataFrame:
        """Ingest raw event and profile lines and return the :func:`compare_offer_lift` report.

        The resulting tables match a full rebuild from all events and the merged profiles. A batch
        is identified by ``name`` or, if omitted, by a fingerprint of its lines. This is idempotent:
        reapplying a batch changes nothing and returns its original report.
        """
        batch_id = name or _fingerprint(event_lines, profile_lines)
        version = next(
            (v for v in self.versions.finished() if v.label == batch_id), None
        )
        if version is None:
            previous = self.versions.latest()
            with self.versions.publish(batch_id) as version:
                self._advance(previous, version, event_lines, profile_lines)
        return self.spark.read.parquet((version.folder / "changes").path)

    def _advance(
        self,
        previous: Version,
        version: Version,
        event_lines: DataFrame,
        profile_lines: DataFrame,
    ) -> None:
        parsed = parse_event_lines(event_lines), parse_profile_lines(profile_lines)
        events, profile_updates = run_concurrently(
            self.spark, [partial(materialize, df) for df in parsed]
        )
        parsed_events = events.filter("status = 'ok'")
        stored_profiles = self._profiles_of(previous)
        _write_tables(
            version,
            events=get_valid_events(parsed_events),
            profiles=merge_profiles(
                stored_profiles, profile_updates.filter("status = 'ok'")
            ).drop("change_type"),
            **{
                "quarantine/event_lines": get_quarantined_lines(events),
                "quarantine/profile_lines": get_quarantined_lines(profile_updates),
                "quarantine/events": get_invalid_events(parsed_events).drop("status"),
            },
        )
        # New members may have earlier events that are not yet reflected in the saved receipts.
        profiles = self._profiles_of(version)
        before = self._tables_of(previous)
        new_members = profiles.join(stored_profiles, "id", "left_anti").selectExpr(
            "id AS person"
        )
        affected_customers = materialize(
            self._log([version]).select("person").union(new_members).distinct()
        )
        log = self._log([*self.versions.finished(), version])
        after = _UpdatedCampaign(before, profiles, log, affected_customers)
        self._save_tables(after, version)
        _write_tables(version, changes=compare_offer_lift(before, after))

    def _save_tables(self, campaign: CampaignTables, version: Version) -> None:
        saved = self._tables_of(version)
        save_tables(campaign, saved)
        CsvTable(self.spark, (version.folder / "offer_lift").path, OFFER_LIFT).write(
            saved.lift
        )
        logger.info("Saved the tables in %s", (version.folder / "tables").path)

    def _tables_of(self, version: Version) -> SavedCampaign:
        return SavedCampaign(
            self.spark, (version.folder / "tables").path, compression="gzip"
        )

    def _profiles_of(self, version: Version) -> DataFrame:
        return self.spark.read.schema(PROFILES).parquet(
            (version.folder / "profiles").path
        )

    def _log(self, versions: list[Version]) -> DataFrame:
        paths = [(version.folder / "events").path for version in versions]
        return self.spark.read.schema(EVENTS_SCHEMA).parquet(*paths)


def compare_offer_lift(before: CampaignTables, after: CampaignTables) -> DataFrame:
    """Return each offer's old and new lift, with counts of new receipts and changed outcomes."""
    outcome = f"struct({', '.join(OUTCOME_COLUMNS)})"
    old_outcomes = before.stored_features.selectExpr(
        *RECEIPT_KEY, f"{outcome} AS earlier"
    )
    receipt_stats = (
        after.stored_features.join(old_outcomes, RECEIPT_KEY, "left")
        .groupBy("offer_id")
        .agg(
            *aliased_columns(
                mean_income="avg(income)",
                mean_days_joined="avg(days_joined)",
                new_receipts="count_if(earlier IS NULL)",
                changed_receipts=f"count_if(earlier IS NOT NULL AND NOT earlier <=> {outcome})",
            )
        )
    )
    old_lift = before.lift.selectExpr(
        "offer_id", "expected_uplift AS old_uplift", "lift_rank AS old_rank"
    )
    return (
        after.lift.drop("prob_comp", "net_amt", "prior_amt")
        .join(old_lift, "offer_id", "left")
        .join(receipt_stats, "offer_id")
    )


def _write_tables(version: Version, **tables: DataFrame) -> None:
    folder = version.folder
    writes = [
        partial(df.write.parquet, (folder / name).path, compression="zstd")
        for name, df in tables.items()
    ]
    run_concurrently(folder.spark, writes)


def _fingerprint(*line_dfs: DataFrame) -> str:
    """Return a digest of numbered lines that is independent of row order and partitioning."""
    hashes = union_all(
        lines.selectExpr(
            f"CAST(xxhash64({index}, line_id, line) AS DECIMAL(38)) AS hash"
        )
        for index, lines in enumerate(line_dfs)
    )
    return hashes.selectExpr("md5(concat_ws('/', count(*), sum(hash)))").first()[0]
