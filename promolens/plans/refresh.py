"""Incrementally update a saved funnel with new and late-arriving event batches."""

from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from promolens.functions.expressions import aliased_columns
from promolens.functions.frames import union_all
from promolens.functions.skew import KeyLoad, repeat_rows, apply_bloom_filter
from promolens.operators.attribution import RECEIPT_KEY
from promolens.operators.catalogue import IS_ADVERT, Catalogue
from promolens.operators.events import EVENTS_SCHEMA, parse_payloads, get_valid_events
from promolens.operators.funnel import OUTCOME_COLUMNS, with_offer_terms
from promolens.operators.timeline import build_timeline, select_attribution_events
from promolens.sources.journal import Entry, Journal, SnapshotSpec

# ``share`` is the fraction of a purchase attributed to a receipt; completions split it evenly.
_STATE_TYPE = """
    STRUCT<time_view: BIGINT, time_comp: BIGINT, time_trans: BIGINT, amount: DOUBLE, share: DOUBLE>
"""
_SCHEMAS = {
    "events": EVENTS_SCHEMA,
    "receipts": f"""
        person STRING, offer_id STRING, time_rec BIGINT, version INT,
        state {_STATE_TYPE}, former {_STATE_TYPE}
    """,
    "organic": "person STRING, time_trans BIGINT, amount DOUBLE, copies BIGINT",
}
_STATE_COLUMNS = [*RECEIPT_KEY, "version", "state"]
_CUSTOMER_BUCKET = "pmod(xxhash64(person), 64)"


class StaleFunnelError(ValueError):
    """Raised when the saved funnel cannot be updated from the given rows."""


class FunnelStore:
    """An incrementally updated store of receipt outcomes and organic purchases.

    A late event can change any earlier outcome, but only for its own customer. A merge therefore
    reruns attribution over the full history of just the customers in the batch, and appends only
    the deltas: new receipt states and signed counts of organic purchases. Deltas are merged on
    read. Only events that can affect an outcome are retained, so customers present in every batch
    stay cheap to process. Which events are retained depends on the catalogue, so its terms are
    saved and checked on every merge.
    """

    def __init__(self, spark: SparkSession, folder: str, catalogue: Catalogue):
        snapshot_specs = {
            "events": SnapshotSpec(_CUSTOMER_BUCKET, ["person", "time"]),
            "receipts": SnapshotSpec(_CUSTOMER_BUCKET, RECEIPT_KEY, _get_latest_states),
            "organic": SnapshotSpec(
                "0", ["person", "time_trans", "amount"], _sum_net_copies
            ),
        }
        self._journal = Journal(spark, folder, _SCHEMAS, snapshot_specs)
        self._catalogue = catalogue

    def merge(self, parsed_log: DataFrame, batch_id: str) -> None:
        """Merge new parsed log rows, unless ``batch_id`` has already been merged."""
        if self._journal.has(batch_id):
            return
        self._require_feed(daily=False)
        if not self._catalogue_fits():
            raise StaleFunnelError(
                "The catalogue has changed in a way that can alter saved outcomes. "
                "Restate the funnel from the whole log before merging more deliveries."
            )
        with self._journal.append(batch_id, self._terms) as entry:
            self._add(entry, get_valid_events(parsed_log))

    def restate(self, parsed_log: DataFrame, batch_id: str) -> None:
        """Rerun attribution on the full log, including all merged rows, and save the deltas."""
        self._require_feed(daily=False)
        if not self._journal.has(batch_id):
            with self._journal.append(batch_id, self._terms) as entry:
                self._correct(entry, get_valid_events(parsed_log))

    def merge_days(self, log: DataFrame, through_day: int | None = None) -> None:
        """Merge unprocessed daily loads, up to and including ``through_day`` if given.

        Row counts are tracked per day. If a merged day has gained rows or the catalogue is
        incompatible, the funnel is restated; ``log`` must then still contain all merged rows.
        """
        self._require_feed(daily=True)
        row_counts = dict(log.groupBy("load_day").count().collect())
        if None in row_counts:
            raise ValueError(f"{row_counts[None]} rows of the log have no load_day.")
        merged_counts = dict(self._journal.notes().get("loads", []))
        new_days = {
            day
            for day in row_counts.keys() - merged_counts
            if through_day is None or day <= through_day
        }
        is_stale = any(
            row_counts.get(day, count) != count for day, count in merged_counts.items()
        )
        is_stale = is_stale or not self._catalogue_fits()
        incomplete_days = [
            day
            for day in sorted(merged_counts)
            if row_counts.get(day, 0) < merged_counts[day]
        ]
        if is_stale and incomplete_days:
            raise StaleFunnelError(
                f"Cannot restate the funnel: load days {incomplete_days} have lost rows."
            )
        if not (is_stale or new_days):
            return
        days = sorted(new_days | merged_counts.keys() if is_stale else new_days)
        updated_counts = sorted(
            (merged_counts | {day: row_counts[day] for day in days}).items()
        )
        events = get_valid_events(parse_payloads(log.filter(log.load_day.isin(days))))
        batch_id = f"loads-after-{self.version()}"
        with self._journal.append(
            batch_id, self._terms | {"loads": updated_counts}
        ) as entry:
            (self._correct if is_stale else self._add)(entry, events)

    def version(self) -> int:
        """Return the current version, which increases on every merge; see :meth:`changes_since`."""
        return self._journal.version()

    def receipts(self) -> DataFrame:
        """Return the current outcome of every receipt."""
        return self.changes_since(self.version()).drop("change_type")

    def funnel(self) -> DataFrame:
        """Return the current funnel with each offer's terms."""
        return with_offer_terms(self.receipts(), self._catalogue)

    def changes_since(self, version: int) -> DataFrame:
        """Return receipt outcomes marked 'inserted', 'updated' or 'unchanged' since ``version``."""
        is_unchanged = " AND ".join(
            f"state.{name} <=> former.{name}" for name in OUTCOME_COLUMNS
        )
        history = self._journal.read("receipts", unfolded_after=version)
        partitioned_history = KeyLoad.even(history, "person").gather(
            history.select(*_STATE_COLUMNS)
        )
        return _get_current_and_previous_states(
            partitioned_history, version + 1
        ).selectExpr(
            *RECEIPT_KEY,
            *[f"state.{name}" for name in OUTCOME_COLUMNS],
            f"""CASE WHEN former IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged'
                     ELSE 'updated' END AS change_type""",
        )

    def organic_purchases(self) -> DataFrame:
        """Return the purchases not currently attributed to any offer."""
        counts = _sum_net_copies(self._journal.read("organic"))
        return repeat_rows(counts, "copies").drop("copies", "copy")

    def _require_feed(self, daily: bool) -> None:
        """Reject mixed feeds: named batches lack daily counts, risking duplicate or lost rows."""
        if (metadata := self._journal.notes()) and ("loads" in metadata) != daily:
            raise StaleFunnelError(
                "A funnel takes either daily loads or named deliveries."
            )

    @cached_property
    def _terms(self) -> dict[str, Any]:
        """The catalogue terms that attribution depends on."""
        terms_expr = f"to_json(struct({IS_ADVERT} AS advert, duration_h))"
        offers = dict(self._catalogue.offers.selectExpr("id", terms_expr).collect())
        return {"offers": offers, "claims_per_hour": self._catalogue.claims_per_hour}

    def _catalogue_fits(self) -> bool:
        """Check that enough purchases were retained and no offer in saved events changed terms."""
        if not self.version():
            return True
        saved_terms = self._journal.notes()
        current_terms = self._terms
        if current_terms["claims_per_hour"] > saved_terms.get("claims_per_hour", 0):
            return False
        changed_ids = {
            offer_id
            for offer_id, _ in saved_terms["offers"].items()
            ^ current_terms["offers"].items()
        }
        if not changed_ids:
            return True
        events = self._journal.read("events")
        return events.filter(events.offer_id.isin(changed_ids)).isEmpty()

    def _add(self, entry: Entry, new_events: DataFrame) -> None:
        load = KeyLoad.of(new_events, "person")
        attribution_events = entry.write(
            "events", select_attribution_events(new_events, self._catalogue, load)
        )
        customers = attribution_events.select("person")
        events = attribution_events.unionByName(self._saved_rows("events", customers))
        changed_states = self._save_states(
            entry, events, self._saved_rows("receipts", customers)
        )
        entry.write(
            "organic",
            _compute_organic_deltas(
                _get_purchase_deltas(new_events), changed_states, load
            ),
        )

    def _correct(self, entry: Entry, events: DataFrame) -> None:
        saved_events = self._journal.read("events")
        saved_states = self._journal.read("receipts")
        load = KeyLoad.of(events, "person")
        attribution_events = select_attribution_events(
            events, self._catalogue, load
        ).select(*saved_events.columns)
        entry.write("events", attribution_events.exceptAll(saved_events))
        changed_states = self._save_states(entry, events, saved_states)
        # Every merged purchase is either organic or attributed; subtract both to get the new ones.
        organic_reversals = self._journal.read("organic").selectExpr(
            "* EXCEPT (copies)", "-copies AS change"
        )
        attributed_reversals = _get_latest_states(saved_states).selectExpr(
            "person", "state.time_trans", "state.amount", "-state.share AS change"
        )
        new_purchases = union_all(
            [_get_purchase_deltas(events), organic_reversals, attributed_reversals]
        )
        entry.write(
            "organic", _compute_organic_deltas(new_purchases, changed_states, load)
        )

    def _save_states(
        self, entry: Entry, events: DataFrame, saved_states: DataFrame
    ) -> DataFrame:
        version = entry.version.number
        load = KeyLoad.of(events, "person")
        # Co-partition saved states with the attribution output to avoid reshuffling the new states.
        saved_states = load.gather(saved_states.select(*_STATE_COLUMNS))
        states = _get_current_and_previous_states(
            union_all([self._attribute(events, version, load), saved_states]), version
        )
        changed_states = states.filter("NOT state <=> former")
        return entry.write(
            "receipts", changed_states.selectExpr("*", f"{version} AS version")
        )

    def _saved_rows(self, table_name: str, customers: DataFrame) -> DataFrame:
        """Read these customers' saved rows; Bloom filter false positives do not change outcomes."""
        df = self._journal.read(table_name, near=customers)
        return apply_bloom_filter(df, customers) if self.version() else df.limit(0)

    def _attribute(self, events: DataFrame, version: int, load: KeyLoad) -> DataFrame:
        share_expr = (
            "if(time_trans IS NULL, 0D, 1 / if(logged, offers_served, 1)) AS share"
        )
        return (
            build_timeline(events, self._catalogue, load)
            .filter("is_receipt")
            .selectExpr(
                *RECEIPT_KEY,
                f"{version} AS version",
                f"struct({', '.join(OUTCOME_COLUMNS)}, {share_expr}) AS state",
            )
        )


def _get_current_and_previous_states(history: DataFrame, version: int) -> DataFrame:
    """Return each receipt's latest ``state``, and its last one before ``version`` as ``former``."""
    return history.groupBy(*RECEIPT_KEY).agg(
        *aliased_columns(
            state="max_by(state, version)",
            former=f"max_by(state, version) FILTER (WHERE version < {version})",
        )
    )


def _get_latest_states(history: DataFrame) -> DataFrame:
    return history.groupBy(*RECEIPT_KEY).agg(
        *aliased_columns(version="max(version)", state="max_by(state, version)")
    )


def _sum_net_copies(organic: DataFrame) -> DataFrame:
    totals = organic.groupBy("person", "time_trans", "amount").agg(
        *aliased_columns(copies="sum(copies)")
    )
    return totals.filter("copies != 0")


def _get_purchase_deltas(events: DataFrame) -> DataFrame:
    purchases = events.filter("kind = 'purchase'")
    return purchases.selectExpr(
        "person", "time AS time_trans", "amount", "1D AS change"
    )


def _compute_organic_deltas(
    purchase_deltas: DataFrame, changed_states: DataFrame, load: KeyLoad
) -> DataFrame:
    """Return organic count deltas: new and no longer attributed purchases, less newly attributed."""
    attribution_deltas = changed_states.selectExpr(
        "person",
        """stack(2, former.time_trans, former.amount, former.share,
                    state.time_trans, state.amount, -state.share)
           AS (time_trans, amount, change)""",
    ).filter("time_trans IS NOT NULL")
    # Only hot keys have many identical purchases, so only they are aggregated before the shuffle.
    regular_deltas, hot_key_deltas = load.split(
        purchase_deltas.unionByName(attribution_deltas)
    )
    return _aggregate_deltas(load.gather(regular_deltas)).unionByName(
        _aggregate_deltas(hot_key_deltas)
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy("person", "time_trans", "amount")
        .agg(*aliased_columns(copies="bigint(rint(sum(change)))"))
        .filter("copies != 0")
    )
