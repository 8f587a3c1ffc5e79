import json

import pytest

from promolens.operators.events import get_invalid_events
from promolens.operators.exploration import preview_tables
from promolens.queries import exploration
from promolens.sources.schemas import OFFER_EVENTS
from promolens.sources.tables import SavedTable
from tests.campaigns import make_campaign, event, make_dataframe, make_dirty_campaign
from tests.comparisons import assert_same_rows


def test_clean_profiles_imputes_means_and_measures_tenure_from_latest_join_date(spark):
    profiles = [
        ("a", 20, "F", 35000.0, 20200101),
        ("b", 41, "M", 70000.0, 20190101),
        ("c", 60, "O", 30000.0, 20230229),
        ("d", 118, None, None, 20171231),
        ("e", 118, " M", float("nan"), 202103),
    ]
    assert_same_rows(
        make_campaign(spark, profiles=profiles).clean_profiles,
        [
            ("a", 20, 35000, 0, 0, 1, 0, 0),
            ("b", 41, 70000, 0, 365, 0, 1, 0),
            ("c", 60, 30000, 0, None, 0, 0, 1),
            ("d", 121 / 3, 45000, 1, 731, 0, 0, 0),
            ("e", 121 / 3, 45000, 1, None, 0, 0, 0),
        ],
    )


def test_clean_profiles_keeps_nulls_when_all_values_are_missing(spark):
    cleaned = make_campaign(
        spark, profiles=[("a", 118, None, None, None)]
    ).clean_profiles
    assert_same_rows(cleaned, [("a", None, None, 1, None, 0, 0, 0)])


def test_channels_match_exactly(spark):
    offers = [
        ("a", "bogo", 5, 5, 3.5, ["Email", "web", "web", None]),
        ("b", "bogo", 1, 1, 1.0, []),
    ]
    assert_same_rows(
        make_campaign(spark, offers=offers).catalogue.offers,
        [("a", "bogo", 5, 5, 84, 1, 0, 0, 0), ("b", "bogo", 1, 1, 24, 0, 0, 0, 0)],
    )


def test_only_plain_decimals_are_parsed_as_amounts(spark):
    amounts = {"4": 4.0, "-0.50": -0.5, "007": 7.0}
    amounts |= dict.fromkeys(
        ["", "NaN", "1e3", "12,50", " 4", "4\n", "+4", ".5", "5.", "٤", "4d"]
    )
    log = [event(text, "T", 0, text) for text in amounts]
    parsed = make_campaign(spark, offer_events=log).parsed_log
    assert dict(parsed.select("person", "amount").collect()) == amounts


@pytest.mark.parametrize(
    ("row", "reason"),
    [
        (event(None, "R", 1, "bogo"), "missing_person"),
        (event("p", "R", None, "bogo"), "missing_time"),
        (event("p", "V", 1, ""), "missing_offer"),
        (event("p", "T", 1, "n/a"), "missing_amount"),
        (("p", None, 1, {"amount": "1"}, 0), "unknown_event"),
    ],
)
def test_invalid_event_is_rejected_with_reason(spark, row, reason):
    campaign = make_campaign(spark, offer_events=[row])
    assert [
        tuple(rejected)
        for rejected in get_invalid_events(campaign.parsed_log).collect()
    ] == [(*row, reason)]
    assert campaign.events.isEmpty()


def test_table_profile_counts_nan_as_null_and_saves_preview(
    spark, odd_folder, tmp_path
):
    profiles = make_dirty_campaign()["profiles"]
    n_missing_income = sum(row[3] is None or row[3] != row[3] for row in profiles)
    report = exploration.profile_input_tables(
        spark, odd_folder, str(tmp_path)
    ).collect()
    assert len(report) == 16
    assert (
        "profiles",
        "income",
        "double",
        len(profiles),
        5,
        n_missing_income,
    ) in report
    assert {row.data_type for row in report} >= {"map<string,string>", "array<string>"}

    preview = SavedTable(
        spark, f"{tmp_path}/preview", "table_name STRING, row_json STRING"
    ).read()
    sample = [
        json.loads(row.row_json)
        for row in preview.filter("table_name = 'profiles'").collect()
    ]
    assert len(sample) == 5
    assert {row["id"] for row in sample} <= {row[0] for row in profiles}
    assert_same_rows(preview, exploration.preview_rows(spark, odd_folder))


def test_preview_is_order_independent_when_rows_differ_only_in_payload(spark):
    log = [event("p", "T", 5, amount) for amount in range(40)]
    original_df, reversed_df = (
        make_dataframe(spark, rows, OFFER_EVENTS) for rows in (log, log[::-1])
    )
    assert_same_rows(
        preview_tables({"log": original_df}),
        preview_tables({"log": reversed_df.repartition(3)}),
    )
