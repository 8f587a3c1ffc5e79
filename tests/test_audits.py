"""Tests for earned rewards, spend between offers and feature drift, using hand-computed cases."""

import numpy as np

from promolens.models.drift import feature_drift
from promolens.operators.exposure import (
    spend_between_offers,
    aggregate_by_exposure_state,
)
from promolens.operators.rewards import audit_earned_rewards
from tests.campaigns import make_campaign, event, make_dataframe, member, parse_scenario
from tests.comparisons import assert_same_rows


def test_rewards_are_audited_against_cumulative_spend(spark):
    log = [
        *parse_scenario("refund", "R 0 bogo; T 1 2; T 3 3; C 2 bogo; C 3 bogo; T 4 -5"),
        *parse_scenario("late", "R 100 bogo; T 99 9; T 220 5; C 150 bogo; T 221 9"),
        *parse_scenario("twice", "R 0 disc; R 0 disc; R 5 disc; T 4 6; T 5 4"),
        *parse_scenario("same-hour", "R 0 bogo; T 1 9; T 1 -6; C 1 bogo; C 0 disc"),
        *parse_scenario("unrewarded", "R 0 inf3; R 0 unlisted; T 1 50"),
    ]
    campaign = make_campaign(spark, offer_events=log)
    expected = [
        ("refund", "bogo", 0, 0.0, 3, 3, "confirmed"),
        ("late", "bogo", 100, 5.0, 220, 150, "mistimed"),
        ("twice", "disc", 0, 10.0, 5, None, "unlogged"),
        ("twice", "disc", 5, 4.0, None, None, "not_reached"),
        ("same-hour", "bogo", 0, 3.0, None, 1, "unearned"),
    ]
    assert_same_rows(
        audit_earned_rewards(campaign.events, campaign.catalogue), expected
    )


def test_exposure_assigns_one_state_per_member_hour_and_excludes_shared_accounts(spark):
    log = parse_scenario("ann", "R 10 inf3; R 20 bogo; V 50 inf3; V 150 bogo")
    log += parse_scenario("ann", "T 9 1; T 82 2; T 83 4; T 240 8")
    log += [event("till", "T", 5, 3)] * 101 + parse_scenario(
        "stranger", "R 0 bogo; T 1 7"
    )
    profiles = [member(person) for person in ("ann", "idle", "till")]
    campaign = make_campaign(spark, offer_events=log, profiles=profiles)
    states = aggregate_by_exposure_state(
        campaign.events, campaign.catalogue, campaign.clean_profiles, 239
    )
    expected = [
        ("all", "viewed", 1, 33, 1, 2.0, 24 * 2 / 33),
        ("all", "unviewed", 1, 98, 1, 4.0, 24 * 4 / 98),
        ("all", "no_offer", 2, 349, 1, 1.0, 24 * 1 / 349),
    ]
    assert_same_rows(spend_between_offers(states).filter("segment = 'all'"), expected)


def test_drift_is_exact_across_range_partitions_and_ignores_rounding_noise(
    spark, sql_settings
):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = np.random.default_rng(3)
    history = rng.normal(0, 1, 900).round(2)
    shifted = rng.normal(1, 2, 400).round(2)

    def make_feature_df(values):
        return make_dataframe(spark, [(value,) for value in values], "x DOUBLE")

    populations = {
        "shifted": shifted,
        "noisy": history + 1e-12,
        "blank": [None],
        "empty": [],
    }
    scored = {name: make_feature_df(values) for name, values in populations.items()}
    ks_distance = max(
        abs((history <= x).mean() - (shifted <= x).mean()) for x in [*history, *shifted]
    )
    n_outside = int(((shifted < history.min()) | (shifted > history.max())).sum())
    expected = [
        ("shifted", "x", 400, shifted.mean(), history.mean(), n_outside, ks_distance),
        ("noisy", "x", 900, history.mean(), history.mean(), 0, 0.0),
        (
            "blank",
            "x",
            1,
            0.0,
            history.mean(),
            0,
            max((history < 0).mean(), (history > 0).mean()),
        ),
    ]
    assert_same_rows(feature_drift(make_feature_df(history), scored, ["x"]), expected)
    assert feature_drift(make_feature_df([]), scored, ["x"]).isEmpty()
