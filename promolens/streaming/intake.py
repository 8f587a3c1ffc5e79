"""Streaming ingestion of the event log and running counts of offer activity."""

from pyspark.sql import DataFrame, SparkSession

from promolens.functions.expressions import (
    HOURS_PER_DAY,
    indicator,
    aliased_columns,
    period_index,
)
from promolens.operators.events import (
    EVENTS_SCHEMA,
    parse_payloads,
    get_invalid_events,
    get_valid_events,
)
from promolens.sources.journal import Journal, SnapshotSpec
from promolens.sources.schemas import OFFER_EVENTS
from promolens.streaming.deliveries import DeliveryStream, filter_new_rows

_COUNTED_KINDS = {"receipts": "receipt", "views": "view", "completions": "completion"}
_COUNTS_SCHEMA = """
    campaign_day BIGINT, offer_id STRING, receipts BIGINT, views BIGINT, completions BIGINT
"""

# Partition by event day so deduplication scans only the days in the batch, even for late events.
_EVENT_DAY_SNAPSHOT = SnapshotSpec(
    f"pmod({period_index('time', HOURS_PER_DAY)}, 512)", ["kind", "time", "person"]
)


def _filter_new_offer_events(
    events_df: DataFrame, journal: Journal, table_name: str
) -> DataFrame:
    incoming_df = events_df.filter("kind != 'purchase'")
    existing_df = journal.read(table_name, near=incoming_df).filter(
        "kind != 'purchase'"
    )
    return filter_new_rows(
        incoming_df, existing_df, ["kind", "person", "offer_id", "time"], rising="time"
    )


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    sum_cols = aliased_columns(**{name: f"sum({name})" for name in _COUNTED_KINDS})
    return counts.groupBy("campaign_day", "offer_id").agg(*sum_cols)


class EventIngestionStream(DeliveryStream):
    """Appends valid events to a table, deduplicating offer events and quarantining invalid rows."""

    input_schema = OFFER_EVENTS

    def __init__(self, spark: SparkSession, output_folder: str):
        super().__init__(spark, output_folder)
        schemas = {
            "events": EVENTS_SCHEMA,
            "quarantine": f"{OFFER_EVENTS}, reason STRING",
        }
        self._journal = Journal(
            spark, self.tables_folder, schemas, {"events": _EVENT_DAY_SNAPSHOT}
        )

    def take_in(self, batch_df: DataFrame, delivery_id: str) -> None:
        if self._journal.has(delivery_id):
            return
        parsed_df = parse_payloads(batch_df)
        valid_df = get_valid_events(parsed_df)
        new_events_df = _filter_new_offer_events(valid_df, self._journal, "events")
        with self._journal.append(delivery_id) as entry:
            entry.write(
                "events",
                new_events_df.unionByName(valid_df.filter("kind = 'purchase'")),
            )
            entry.write("quarantine", get_invalid_events(parsed_df))

    def events(self) -> DataFrame:
        """Return the valid events ingested so far."""
        return self._journal.read("events")

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows with their rejection reasons."""
        return self._journal.read("quarantine")


class DailyOfferActivityStream(DeliveryStream):
    """Maintains counts of distinct receipts, views and completions per offer and campaign day.

    Events are counted by event time, regardless of how late they arrive.
    """

    input_schema = OFFER_EVENTS

    def __init__(self, spark: SparkSession, output_folder: str):
        super().__init__(spark, output_folder)
        schemas = {"counted": EVENTS_SCHEMA, "counts": _COUNTS_SCHEMA}
        snapshots = {
            "counted": _EVENT_DAY_SNAPSHOT,
            "counts": SnapshotSpec("0", ["campaign_day"], _sum_daily_counts),
        }
        self._journal = Journal(spark, self.tables_folder, schemas, snapshots)

    def take_in(self, batch_df: DataFrame, delivery_id: str) -> None:
        if self._journal.has(delivery_id):
            return
        new_events_df = _filter_new_offer_events(
            get_valid_events(parse_payloads(batch_df)), self._journal, "counted"
        )
        with self._journal.append(delivery_id) as entry:
            increments_df = entry.write("counted", new_events_df).select(
                "offer_id",
                *aliased_columns(campaign_day=period_index("time", HOURS_PER_DAY)),
                *aliased_columns(
                    **{
                        name: indicator(f"kind = '{kind}'")
                        for name, kind in _COUNTED_KINDS.items()
                    }
                ),
            )
            entry.write("counts", _sum_daily_counts(increments_df))

    def counts(self) -> DataFrame:
        """Return the counts as of the latest batch."""
        return _sum_daily_counts(self._journal.read("counts"))
