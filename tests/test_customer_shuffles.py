"""Tests that hot keys are split from regular customers without changing attribution results."""

import pytest

from promolens.functions.skew import KeyLoad
from promolens.operators.attribution import RECEIPT_KEY
from promolens.operators.funnel import OUTCOME_COLUMNS
from promolens.operators.timeline import build_timeline, organic_purchases
from tests import brute_force
from tests.campaigns import SHORT_OFFERS, make_campaign, make_random_log
from tests.comparisons import assert_same_rows


def test_only_hot_keys_are_isolated_and_task_count_scales_with_rows(spark, monkeypatch):
    monkeypatch.setattr("promolens.functions.skew.MAX_ROWS_PER_TASK", 100)
    skewed_df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 'till', string(id % 500)) AS person"
    )
    key_load = KeyLoad.of(skewed_df, "person")
    assert [df.count() for df in key_load.split(skewed_df)] == [2_000, 1_000]
    assert key_load.tasks == 30


@pytest.mark.parametrize("busy", ["false", "xxhash64(person) % 2 = 0"])
def test_attribution_is_independent_of_hot_key_predicate(spark, busy):
    log = make_random_log(seed=11, customers=60, busiest=400)
    campaign = make_campaign(spark, offers=SHORT_OFFERS, offer_events=log)
    inputs = campaign.events, campaign.catalogue, KeyLoad("person", busy, 3)
    timeline = build_timeline(*inputs)
    expected_funnel, expected_organic = brute_force.attribute(SHORT_OFFERS, log)
    assert_same_rows(
        timeline.filter("is_receipt").select(*RECEIPT_KEY, *OUTCOME_COLUMNS),
        expected_funnel,
    )
    assert_same_rows(organic_purchases(timeline, *inputs), expected_organic)
