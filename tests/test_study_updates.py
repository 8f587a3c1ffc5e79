"""Tests for ingesting raw batches into a saved study. All lines, valid or not, are synthetic."""

import json

import pytest

from promolens.plans import update
from promolens.plans.update import SavedStudy
from promolens.sources.schemas import RAW_LINES
from tests.campaigns import make_campaign, make_dataframe, member, parse_scenario
from tests.comparisons import assert_same_rows

PROFILES = [member("ann"), member("bob"), ("idle", 118, None, None, 20220101)]
LOG = [
    *parse_scenario("ann", "T 0 4; R 700 bogo; V 705 bogo"),
    *parse_scenario("bob", "T 1 3; R 2 disc; V 3 disc; C 4 disc; T 4 15"),
    *parse_scenario("idle", "T 0 2; R 1 disc; V 2 disc"),
    *parse_scenario("newcomer", "T 0 6; R 5 bogo"),
]
UPDATED_PROFILES = [
    ("bob", 60, "M", 90000.0, 20230101),
    ("newcomer", 20, "O", 20000.0, 20240301),
]
NEW_EVENTS = [
    *parse_scenario("ann", "R 700 bogo; C 730 bogo; T 730 20; T 0 4"),
    *parse_scenario("bob", "R 720 inf3"),
]


def _build_raw_lines_df(spark, fields, rows, *extra_lines):
    json_lines = [json.dumps(dict(zip(fields.split(), row))) for row in rows]
    return make_dataframe(
        spark, list(enumerate([*json_lines, *extra_lines])), RAW_LINES
    )


def test_update_matches_full_rebuild_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    invalid_event = ("ann", "app opened", 721, {})
    events = _build_raw_lines_df(
        spark,
        "person event time value",
        [*NEW_EVENTS, invalid_event],
        '{"person": "cut',
    )
    profiles = _build_raw_lines_df(
        spark, "id age gender income became_member_on", UPDATED_PROFILES, '{"id": 5}'
    )
    study = SavedStudy(spark, str(tmp_path))
    study.begin(make_campaign(spark, profiles=PROFILES, offer_events=LOG))

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(update, "semi_join", raise_interrupted)
        study.apply(events, profiles)
    assert study.tables().features.count() == 3

    changes = study.apply(events, profiles)
    summary_df = changes.selectExpr(
        "offer_id", "new_receipts", "changed_receipts", "old_rank"
    )
    assert_same_rows(
        summary_df, [("bogo", 1, 1, 2), ("disc", 0, 0, 1), ("inf3", 1, 0, None)]
    )

    merged_profiles = [PROFILES[0], PROFILES[2], *UPDATED_PROFILES]
    rebuilt_campaign = make_campaign(
        spark, profiles=merged_profiles, offer_events=LOG + NEW_EVENTS
    )
    for table in (
        "clean_profiles",
        "stored_features",
        "organic_purchases",
        "members",
        "lift",
    ):
        assert_same_rows(
            getattr(study.tables(), table), getattr(rebuilt_campaign, table)
        )

    quarantine = study.versions.latest().folder / "quarantine"
    assert quarantine.names() == ["event_lines", "events", "profile_lines"]
    assert all(
        spark.read.parquet((quarantine / n).path).count() == 1
        for n in quarantine.names()
    )

    files_before = set(tmp_path.rglob("*"))
    assert_same_rows(study.apply(events.repartition(3), profiles), changes)
    assert set(tmp_path.rglob("*")) == files_before
