"""Campaign tables, built lazily from raw inputs or loaded from saved files."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from promolens.functions.skew import KeyLoad
from promolens.models.spend_rows import (
    baseline_spend_rows,
    offer_spend_rows,
    materialize_spend_inputs,
)
from promolens.operators.catalogue import Catalogue, clean_offers
from promolens.operators.events import parse_payloads, get_valid_events
from promolens.operators.features import (
    customer_features,
    customer_history,
    join_member_histories,
    receipt_features,
)
from promolens.operators.lift import offer_lift
from promolens.operators.profiles import (
    PROFILE_ATTRIBUTES,
    clean_profiles,
    get_latest_join_date,
)
from promolens.operators.timeline import build_timeline, organic_purchases
from promolens.settings import HORIZON_HOURS, SCORING_DATE
from promolens.sources.schemas import MEMBERS, OFFER_LIFT, PREPARED_TABLES
from promolens.sources.scratch import materialize, materialize_by_key
from promolens.sources.tables import CsvTable, SavedTable, read_input


class CampaignTables(ABC):
    """Source-independent interface to the tables needed for training and scoring."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @property
    @abstractmethod
    def catalogue(self) -> Catalogue:
        """The cleaned offers."""

    @property
    @abstractmethod
    def clean_profiles(self) -> DataFrame:
        """The cleaned profiles."""

    @property
    @abstractmethod
    def features(self) -> DataFrame:
        """The feature table, with one row per offer received by a member."""

    @property
    @abstractmethod
    def organic_purchases(self) -> DataFrame:
        """The purchases not attributed to any offer."""

    @property
    @abstractmethod
    def history(self) -> DataFrame:
        """Offer and organic purchase totals per customer, covering at least the members."""

    @property
    @abstractmethod
    def tenure_date(self) -> date | None:
        """The reference date for tenure in the cleaned profiles."""

    @cached_property
    def stored_features(self) -> DataFrame:
        """The feature table, materialized in scratch storage for repeated scans."""
        return materialize(self.features)

    @cached_property
    def members(self) -> DataFrame:
        """Each member's cleaned profile and history."""
        return join_member_histories(self.clean_profiles, self.history)

    @cached_property
    def lift(self) -> DataFrame:
        """Each offer's expected uplift."""
        return offer_lift(self.stored_features)

    @cached_property
    def offer_spend_rows(self) -> DataFrame:
        """Training data for the offer spend models; reuses materialized features if available."""
        is_cached = "stored_features" in vars(self)
        features = (
            self.stored_features
            if is_cached
            else materialize_spend_inputs(self.features)
        )
        return offer_spend_rows(features)

    @cached_property
    def baseline_spend_rows(self) -> DataFrame:
        """Training data for the baseline spend model."""
        return baseline_spend_rows(self.history, self.clean_profiles)

    def customer_features(
        self, scoring_date: date = SCORING_DATE, horizon_hours: int = HORIZON_HOURS
    ) -> DataFrame:
        """Return each member's twelve features as of the scoring date."""
        tenure_offset_days = (scoring_date - (self.tenure_date or scoring_date)).days
        return customer_features(self.members, tenure_offset_days, horizon_hours)


class Campaign(CampaignTables):
    """A campaign's raw inputs and the tables derived from them.

    ``table`` returns an input by name. ``reuse_timeline`` materializes the attributed timeline,
    which is worthwhile when a job reads two or more tables derived from it. ``reuse_log``
    materializes the parsed log, so text formats are parsed only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: Callable[[str], DataFrame],
        reuse_timeline: bool = False,
        reuse_log: bool = False,
    ):
        super().__init__(spark)
        self.table = table
        self.reuse_timeline = reuse_timeline
        self.reuse_log = reuse_log

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        extension: str = "parquet",
        reuse_timeline: bool = False,
    ) -> "Campaign":
        """Create a campaign from the Parquet or JSON Lines inputs in ``folder``."""
        read_table = partial(read_input, spark, folder, extension=extension)
        return cls(spark, read_table, reuse_timeline, reuse_log=extension != "parquet")

    def before(self, cutoff_hour: int) -> "Campaign":
        """Return a copy of the campaign filtered to events before ``cutoff_hour``."""

        def read_filtered_table(name: str) -> DataFrame:
            df = self.table(name)
            return df.filter(f"time < {cutoff_hour}") if name == "offer_events" else df

        return Campaign(
            self.spark,
            read_filtered_table,
            reuse_timeline=True,
            reuse_log=self.reuse_log,
        )

    @cached_property
    def catalogue(self) -> Catalogue:
        return Catalogue(clean_offers(self.table("offers")))

    @cached_property
    def clean_profiles(self) -> DataFrame:
        return clean_profiles(self.table("profiles"))

    @cached_property
    def tenure_date(self) -> date | None:
        return get_latest_join_date(self.table("profiles"))

    @cached_property
    def parsed_log(self) -> DataFrame:
        """All event log rows, with the offer id and amount parsed from the payload."""
        return parse_payloads(self.table("offer_events"))

    @cached_property
    def _flat_log(self) -> DataFrame:
        flat_log = self.parsed_log.drop("value", "load_day")
        return materialize(flat_log) if self.reuse_log else flat_log

    @cached_property
    def events(self) -> DataFrame:
        """The valid receipts, views, completions and purchases, including duplicates."""
        return get_valid_events(self._flat_log)

    @cached_property
    def load(self) -> KeyLoad:
        """The log's distribution by customer; includes invalid rows to avoid reading payloads."""
        return KeyLoad.of(self._flat_log.filter("person IS NOT NULL"), "person")

    @cached_property
    def timeline(self) -> DataFrame:
        """The attributed receipts and purchase hours of every customer."""
        timeline = build_timeline(self.events, self.catalogue, self.load)
        if self.reuse_timeline:
            return materialize_by_key(timeline, "person", self.load.tasks)
        return timeline

    @cached_property
    def features(self) -> DataFrame:
        return receipt_features(self.timeline, self.catalogue, self.clean_profiles)

    @cached_property
    def organic_purchases(self) -> DataFrame:
        return organic_purchases(self.timeline, self.events, self.catalogue, self.load)

    @cached_property
    def history(self) -> DataFrame:
        return customer_history(self.timeline)


class SavedCampaign(CampaignTables):
    """A campaign backed by the four prepared CSV tables and the summary reports in a folder.

    ``compression`` is the codec for writing the CSV files; it is not needed for reading.
    """

    def __init__(
        self, spark: SparkSession, folder: str, compression: str | None = None
    ):
        super().__init__(spark)
        self.tables = {
            name: CsvTable(spark, f"{folder}/{name}", schema, compression)
            for name, schema in PREPARED_TABLES.items()
        }
        self.saved_members = SavedTable(spark, f"{folder}/reports/members", MEMBERS)
        self.saved_lift = SavedTable(spark, f"{folder}/reports/offer_lift", OFFER_LIFT)
        self.tenure = SavedTable(spark, f"{folder}/reports/tenure", "measured_on DATE")
        self.invariants = SavedTable(
            spark,
            f"{folder}/reports/funnel_invariants",
            "rule_name STRING, expected BIGINT, actual BIGINT, ok BOOLEAN",
        )

    @cached_property
    def catalogue(self) -> Catalogue:
        return Catalogue(self.tables["clean_offers"].read())

    @cached_property
    def clean_profiles(self) -> DataFrame:
        return self.tables["clean_profiles"].read()

    @cached_property
    def tenure_date(self) -> date | None:
        return self.tenure.read().first().measured_on

    @cached_property
    def features(self) -> DataFrame:
        return self.tables["receipt_features"].read()

    @cached_property
    def organic_purchases(self) -> DataFrame:
        return self.tables["organic_purchases"].read()

    @cached_property
    def history(self) -> DataFrame:
        return self.members.filter("received IS NOT NULL").drop(*PROFILE_ATTRIBUTES)

    @cached_property
    def members(self) -> DataFrame:
        return self.saved_members.read()

    @cached_property
    def lift(self) -> DataFrame:
        return self.saved_lift.read()
