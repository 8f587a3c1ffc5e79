"""Test that incremental refreshes and streams match a single batch run over the full log."""

import pytest
from pyspark.errors import StreamingQueryException

from promolens.operators.events import deduplicate_events, get_invalid_events
from promolens.operators.funnel import offer_funnel
from promolens.plans.campaign import Campaign
from promolens.plans.refresh import FunnelStore, StaleFunnelError
from promolens.queries.attribution import refresh_funnel
from promolens.sources.journal import Entry
from promolens.streaming.deliveries import filter_new_rows
from promolens.streaming.funnel import FunnelStream
from promolens.streaming.intake import DailyOfferActivityStream, EventIngestionStream
from tests import brute_force
from tests.campaigns import (
    OFFERS,
    SHORT_OFFERS,
    make_campaign,
    make_random_log,
    parse_scenario,
)
from tests.comparisons import assert_same_rows


@pytest.fixture(autouse=True)
def frequent_snapshots(monkeypatch):
    monkeypatch.setattr("promolens.sources.journal.DELIVERIES_PER_ERA", 2)


@pytest.fixture(scope="module")
def campaign(spark, odd_folder):
    return Campaign.read(spark, odd_folder, reuse_timeline=True)


def test_incremental_merge_matches_full_recompute_and_reports_changes(spark, tmp_path):
    log = make_random_log(seed=7, customers=400)
    full_campaign = make_campaign(spark, offers=SHORT_OFFERS, offer_events=log)
    store = FunnelStore(spark, str(tmp_path), full_campaign.catalogue)
    prev = {}
    for day in (-1, 20, 21, 34):
        version = store.version()
        store.merge_days(full_campaign.table("offer_events"), day)
        funnel, organic = brute_force.attribute(
            SHORT_OFFERS, [row for row in log if row[4] <= day]
        )
        changes = [
            (
                "inserted"
                if row[:3] not in prev
                else "updated" if prev[row[:3]] != row else None
            )
            for row in funnel
        ]
        expected = [
            (*row, change or "unchanged") for row, change in zip(funnel, changes)
        ]
        assert_same_rows(store.changes_since(version), expected)
        assert_same_rows(store.organic_purchases(), organic)
        prev = {row[:3]: row for row in funnel}

    version = store.version()
    store.merge_days(full_campaign.table("offer_events"))
    store.merge_days(full_campaign.table("offer_events"), 20)
    assert store.version() == version


def _refresh_and_verify(spark, store_path, offers, log):
    """Merge the log by day with a new store instance and assert it matches brute force."""
    full_campaign = make_campaign(spark, offers=offers, offer_events=log)
    store = FunnelStore(spark, str(store_path), full_campaign.catalogue)
    store.merge_days(full_campaign.table("offer_events"))
    funnel, organic = brute_force.attribute(offers, log)
    assert_same_rows(store.receipts(), funnel)
    assert_same_rows(store.organic_purchases(), organic)


def test_merge_includes_late_rows_for_partially_loaded_days(spark, tmp_path):
    log = make_random_log(seed=8, customers=60, busiest=400)
    early_events = [row for row in log if row[4] <= 20]
    for log_snapshot in (early_events[::2], [row for row in log if row[4] <= 25], log):
        _refresh_and_verify(spark, tmp_path, SHORT_OFFERS, log_snapshot)
    with pytest.raises(StaleFunnelError, match="lost rows"):
        _refresh_and_verify(spark, tmp_path, SHORT_OFFERS, log[1:])


EARLY_EVENTS = parse_scenario("p", "R 0 bogo; V 1 bogo; C 5 bogo; T 5 20; T 5 7")
LATE_ADVERT_EVENTS = parse_scenario("p", "R 2 inf3; V 3 inf3", load_day=1)


def test_catalogue_change_restates_daily_funnel(spark, tmp_path):
    _refresh_and_verify(spark, tmp_path, OFFERS[:1], EARLY_EVENTS)
    _refresh_and_verify(spark, tmp_path, OFFERS, EARLY_EVENTS + LATE_ADVERT_EVENTS)
    shortened_offers = [("bogo", "bogo", 5, 5, 0.1, []), *OFFERS[1:]]
    _refresh_and_verify(
        spark, tmp_path, shortened_offers, EARLY_EVENTS + LATE_ADVERT_EVENTS
    )


def test_catalogue_change_blocks_merges_until_funnel_is_restated(spark, tmp_path):
    def open_store(offers, log):
        source = make_campaign(spark, offers=offers, offer_events=log)
        return FunnelStore(spark, str(tmp_path), source.catalogue), source.parsed_log

    store, early_df = open_store(OFFERS[:1], EARLY_EVENTS)
    store.merge(early_df, "early")
    store, late_df = open_store(OFFERS, LATE_ADVERT_EVENTS)
    with pytest.raises(StaleFunnelError, match="catalogue"):
        store.merge(late_df, "late")
    with pytest.raises(StaleFunnelError, match="either"):
        store.merge_days(late_df)
    store.restate(early_df, "restated")
    store.merge(late_df, "late")
    funnel, organic = brute_force.attribute(OFFERS, EARLY_EVENTS + LATE_ADVERT_EVENTS)
    assert_same_rows(store.receipts(), funnel)
    assert_same_rows(store.organic_purchases(), organic)


def test_refresh_funnel_matches_batch_funnel(spark, odd_folder, campaign):
    refreshed_df = refresh_funnel(spark, odd_folder).drop("change_type")
    batch_df = offer_funnel(campaign.timeline, campaign.catalogue)
    assert_same_rows(refreshed_df, batch_df.select(*refreshed_df.columns))


@pytest.mark.parametrize("max_hashes", [0, 1000])
def test_filter_new_rows_with_and_without_broadcast(spark, max_hashes):
    incoming_df = spark.range(40, 60).union(spark.range(55, 70))
    new_df = filter_new_rows(
        incoming_df, spark.range(0, 100, 2), ["id"], "id", max_hashes
    )
    assert_same_rows(new_df, spark.range(41, 70, 2))


@pytest.fixture
def replay(campaign, tmp_path, monkeypatch):
    """Return a function that streams the log in two micro-batches.

    The second batch crashes partway through, is retried, and is then replayed to simulate
    a lost commit.
    """
    monkeypatch.setattr("promolens.sources.journal.DELIVERIES_PER_ERA", 1)
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    log_df = campaign.table("offer_events")
    original_write = Entry.write

    def write_then_crash(entry, table, rows):
        original_write(entry, table, rows)
        raise InterruptedError

    def run(stream_factory):
        log_df.filter("load_day < 15").write.json(str(input_dir))
        stream_factory(str(output_dir)).start(str(input_dir), "json").awaitTermination()

        log_df.filter("load_day >= 15").write.mode("append").json(str(input_dir))
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Entry, "write", write_then_crash)
            stream_factory(str(output_dir)).start(
                str(input_dir), "json"
            ).awaitTermination()

        stream = stream_factory(str(output_dir))
        stream.start(str(input_dir), "json").awaitTermination()
        stream.take_in(log_df.filter("load_day >= 15"), "batch-1")
        return stream

    return run


def test_ingestion_stream_stores_each_event_exactly_once(spark, campaign, replay):
    stream = replay(lambda output_dir: EventIngestionStream(spark, output_dir))
    assert_same_rows(
        stream.events(), deduplicate_events(campaign.events).drop("copies")
    )
    assert_same_rows(
        stream.quarantine().drop("value"),
        get_invalid_events(campaign.parsed_log).drop("value"),
    )


def test_daily_counts_include_late_rows_and_ignore_duplicates(spark, campaign, replay):
    stream = replay(lambda output_dir: DailyOfferActivityStream(spark, output_dir))
    expected_df = (
        campaign.events.filter("kind != 'purchase'")
        .distinct()
        .selectExpr("floor(time / 24) AS day", "offer_id", "kind")
        .groupBy("day", "offer_id")
        .pivot("kind", ["receipt", "view", "completion"])
        .count()
        .fillna(0)
    )
    assert_same_rows(stream.counts(), expected_df)


def test_streaming_funnel_corrects_earlier_outcomes(spark, campaign, replay):
    store = replay(
        lambda output_dir: FunnelStream(spark, output_dir, campaign.catalogue)
    ).store
    assert_same_rows(
        store.funnel(), offer_funnel(campaign.timeline, campaign.catalogue)
    )
    assert_same_rows(store.organic_purchases(), campaign.organic_purchases)
