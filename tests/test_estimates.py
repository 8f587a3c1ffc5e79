"""Test estimates and metrics against exact or brute-force reference computations."""

import random

import numpy as np
import pandas as pd
import pytest

from promolens.models.matching import matched_view_effects, spend_in_offer_window
from promolens.models.metrics import classification_metrics, regression_metrics
from promolens.models.mixture import spend_mixture_by_offer
from promolens.models.splits import holdout_split
from promolens.operators.lift import lift_standard_errors, offer_lift
from promolens.operators.sketches import approx_offer_reach, approx_spend_cutoffs
from tests.campaigns import (
    SHORT_OFFERS,
    make_campaign,
    event,
    make_dataframe,
    make_random_log,
)
from tests.comparisons import area_under_roc, assert_same_rows, to_pandas


def test_auc_is_exact_with_tied_and_nearly_equal_scores(spark):
    rng = np.random.default_rng(2)
    scores = np.r_[
        rng.uniform(size=3000),
        rng.choice([0, 0.5, 1, -2, 7], 500),
        10 ** rng.uniform(-40, -5, 500),
        0.3 + rng.uniform(size=500) * 1e-9,
    ]
    labels = (rng.uniform(size=len(scores)) < 0.2 + scores / 2).astype(int)
    rows = [("mixed", *pair) for pair in zip(labels.tolist(), scores.tolist())] + [
        ("lone", 0, 0.1)
    ]
    df = make_dataframe(spark, rows, "scope STRING, y INT, p DOUBLE")
    metrics = {
        row.scope: row
        for row in classification_metrics(df, ["scope"], "y", "p").collect()
    }
    expected_auc = area_under_roc(pd.Series(labels), pd.Series(scores))
    assert metrics["mixed"].auc_score == pytest.approx(expected_auc, rel=1e-12)
    assert metrics["mixed"].tp == ((scores > 0.5) & (labels == 1)).sum()
    assert tuple(metrics["lone"])[1:] == (0, 0, 0, 1, 0, 0, 0, None, None)


def test_r_squared_is_null_for_constant_labels(spark):
    df = spark.range(999).selectExpr("'a' AS scope", "0.1D AS y", "0.6D AS p")
    assert_same_rows(
        regression_metrics(df, ["scope"], "y", "p"), [("a", 999, 0.25, None)]
    )


def test_holdout_split_is_balanced_and_independent_of_partitioning(spark):
    df = spark.range(60_000)
    split_df = holdout_split(df, ["id"])
    fold_sizes = dict(split_df.groupBy("fold").count().collect())
    assert fold_sizes == pytest.approx(
        {None: 12_000, 0: 16_000, 1: 16_000, 2: 16_000}, abs=400
    )
    assert split_df.where("(split = 'test') != (fold IS NULL)").isEmpty()
    assert holdout_split(df.repartition(7), ["id"]).exceptAll(split_df).isEmpty()
    assert not holdout_split(df, ["id"], seed=1).exceptAll(split_df).isEmpty()


def test_standard_errors_match_customer_level_bootstrap(spark):
    rng = np.random.default_rng(6)
    size, num_customers = 9000, 4000
    person = np.where(
        rng.uniform(size=size) < 1 / 3, 0, rng.integers(1, num_customers, size)
    )
    features_pdf = pd.DataFrame(
        {
            "person": person,
            "offer_id": rng.choice(
                ["common", "uncommon", "rare"], size, p=[0.97, 0.026, 0.004]
            ),
            "time_view": 1,
            "success": rng.integers(0, 2, size),
            "amount": rng.lognormal(2, 0.6, num_customers)[person]
            + rng.uniform(size=size),
            "reward": 2,
            "avg_purch_amt_prior": rng.uniform(0, 8, size),
        }
    )
    features_df = spark.createDataFrame(features_pdf)
    actual = {row.offer_id: row for row in lift_standard_errors(features_df).collect()}
    for lift in offer_lift(features_df).collect():
        assert actual[lift.offer_id].expected_uplift == pytest.approx(
            lift.expected_uplift
        )
    assert actual["rare"].completers < 30
    assert actual["rare"].std_error is None

    customer_ids = np.unique(person)
    samples = rng.choice(customer_ids, (2000, len(customer_ids)))
    bootstrap_counts = [
        np.bincount(sample, minlength=num_customers) for sample in samples
    ]
    for offer in ("common", "uncommon"):
        group = features_pdf[features_pdf.offer_id == offer]
        weights = np.array(bootstrap_counts)[:, group.person]
        receipts = weights.sum(axis=1)
        successes = weights @ group.success
        net = weights @ (group.success * (group.amount - 2)) / successes
        uplifts = (
            successes
            / receipts
            * (net - weights @ group.avg_purch_amt_prior / receipts)
        )
        row = actual[offer]
        assert row.completers == group[group.success == 1].person.nunique()
        assert row.std_error == pytest.approx(uplifts.std(), rel=0.15)
        assert row.upper_bound - row.expected_uplift == pytest.approx(
            1.96 * row.std_error
        )


def _densities(amounts, weights, means, stddevs):
    z_scores = (amounts[:, None] - means) / stddevs
    return weights * np.exp(-(z_scores**2) / 2) / (stddevs * np.sqrt(2 * np.pi))


def _unbinned_likelihood(amounts):
    is_lower_half = np.argsort(np.argsort(amounts)) < len(amounts) // 2
    resp = np.column_stack([is_lower_half, ~is_lower_half]).astype(float)
    for _ in range(201):
        means = amounts @ resp / resp.sum(axis=0)
        variances = (resp * (amounts[:, None] - means) ** 2).sum(axis=0) / resp.sum(
            axis=0
        )
        densities = _densities(
            amounts, resp.mean(axis=0), means, np.maximum(variances**0.5, 0.1)
        )
        resp = densities / densities.sum(axis=1, keepdims=True)
    return np.log(densities.sum(axis=1)).mean()


def test_binned_mixture_fits_as_well_as_unbinned_mixture(spark):
    rng = np.random.default_rng(9)
    samples = {
        "two_peaks": np.r_[rng.normal(5, 1, 3000), rng.normal(18, 2.5, 1000)].round(2),
        "skewed": rng.lognormal(1, 0.8, 40),
        "far_from_zero": 1e5 + np.r_[rng.normal(0, 0.3, 200), rng.normal(4, 0.5, 100)],
        "long_tail": np.r_[rng.normal(3, 0.2, 300), rng.lognormal(6, 3, 30)],
        "constant": np.full(30, 4.0),
    }
    rows = [
        (offer, amount)
        for offer, amounts in samples.items()
        for amount in amounts.tolist()
    ]
    rows += [("too_few", 1.0)] * 29 + [("too_few", 0.0), ("skewed", -2.0)]
    actual = to_pandas(
        spend_mixture_by_offer(
            make_dataframe(spark, rows, "offer_id STRING, amount DOUBLE")
        )
    )
    assert set(actual.offer_id) == set(samples)
    for offer, components in actual.sort_values("component").groupby("offer_id"):
        params = components[["weight", "mean_amount", "deviation"]].to_numpy().T
        log_likelihood = np.log(_densities(samples[offer], *params).sum(axis=1)).mean()
        assert list(components.log_likelihood) == pytest.approx([log_likelihood] * 2)
        assert log_likelihood >= _unbinned_likelihood(samples[offer]) - 1e-4
        assert components.weight.sum() == pytest.approx(1)
        assert components.deviation.min() >= 0.1
    peaks = actual[actual.offer_id == "two_peaks"].sort_values("component")
    assert list(peaks.mean_amount) == pytest.approx([5, 18], abs=0.3)


def test_approx_reach_is_within_tolerance_and_ignores_duplicates_and_order(spark):
    events_df = spark.range(120_000).selectExpr(
        "if(id % 1000 = 0, 'view', 'receipt') AS kind",
        "if(id % 70001 = 0, '', string(id % 70001)) AS person",
        "string(id % 3) AS offer_id",
        "id % 400 - 10 AS time",
    )
    keys = ["scope", "span", "kind"]
    expected = (
        events_df.selectExpr("*", "explode(array(offer_id, 'all')) AS scope")
        .selectExpr("*", "explode(array(string(floor(time / 168)), 'all')) AS span")
        .toArrow()
        .to_pandas()
        .groupby(keys)
        .person.agg(["size", "nunique"])
    )
    reach_df = approx_offer_reach(events_df)
    actual = to_pandas(reach_df).set_index(keys).sort_index()
    assert list(actual.n_events) == list(expected["size"])
    assert list(actual.customers) == pytest.approx(list(expected["nunique"]), rel=0.03)
    reach_with_duplicates_df = approx_offer_reach(
        events_df.union(events_df).repartition(5)
    )
    assert_same_rows(
        reach_with_duplicates_df.drop("n_events"), reach_df.drop("n_events")
    )


def test_spend_cutoffs_are_within_rank_error_tolerance(spark):
    features_df = spark.range(100_000).selectExpr(
        "'a' AS offer_id", "int(id % 2) AS success", "id % 2 * sqrt(id) AS amount"
    )
    amounts = to_pandas(features_df).amount.to_numpy()
    scopes = {
        "all_receipts": amounts,
        "a": amounts[amounts > 0],
        "organic": np.array([-1.0]),
    }
    cutoffs = approx_spend_cutoffs(
        features_df, make_dataframe(spark, [(-1.0,)], "amount DOUBLE")
    ).collect()
    assert len(cutoffs) == 15
    for scope, pct, n, cutoff in cutoffs:
        assert n == len(scopes[scope])
        assert (scopes[scope] < cutoff).mean() <= pct / 100 + 0.001
        assert (scopes[scope] <= cutoff).mean() >= pct / 100 - 0.001


def test_spend_in_offer_window_sums_purchases_per_receipt(spark):
    log = make_random_log(seed=3, customers=60, busiest=300)
    campaign = make_campaign(spark, offers=SHORT_OFFERS, offer_events=log)
    duration_hours = {offer[0]: offer[4] * 24 for offer in SHORT_OFFERS}
    receipts = {
        (p, v["offer id"], t) for p, name, t, v, _ in log if name == "offer received"
    }
    purchases = [
        (p, t, float(v["amount"])) for p, name, t, v, _ in log if name == "transaction"
    ]
    expected = [
        (
            person,
            offer,
            start,
            sum(
                a for p, t, a in purchases if p == person and 0 < t - start <= duration
            ),
        )
        for person, offer, start in receipts
        if (duration := duration_hours.get(offer)) is not None
    ]
    assert_same_rows(
        spend_in_offer_window(campaign.timeline, campaign.catalogue), expected
    )


def test_propensity_matching_recovers_effect_overstated_by_naive_estimate(spark):
    rng, true_effect = random.Random(1), 4.0
    profiles = [("till", 50, "F", 60000.0, 20200101)]
    log = []
    for i in range(5000):
        person, wealth = f"c{i}", rng.uniform(-1, 1)
        viewed = int(rng.random() < 1 / (1 + np.exp(-2 * wealth)))
        spend = 20 + 15 * wealth + true_effect * viewed + rng.gauss(0, 1)
        profiles.append((person, 40, "F", 60000 + 30000 * wealth, 20200101))
        log += [event(person, "R", 0, "bogo"), event(person, "T", 9, round(spend, 2))]
        log += [event(person, "V", 1, "bogo")] * viewed
    for hour in range(200):
        log += [event("till", code, hour, "bogo") for code in "RV"]
        log += [event("till", "T", hour, 30)] * 20
    campaign = make_campaign(spark, profiles=profiles, offer_events=log)
    outcomes_df = spend_in_offer_window(campaign.timeline, campaign.catalogue)
    (result,) = matched_view_effects(campaign.features, outcomes_df).collect()
    assert result.effect == pytest.approx(true_effect, abs=0.2)
    assert result.lower_bound < result.effect < result.upper_bound < result.effect + 0.2
    assert result.naive_effect > 2 * true_effect
    assert abs(result.propensity_gap) < result.naive_propensity_gap / 20
    assert result.viewers + result.non_viewers == 5200
