"""Tests for releasing tuned models and backtesting the recommender on later sends."""

import pytest

from promolens.models.store import SPEND_SEARCH, ModelStore
from promolens.plans.backtest import backtest_recommendations
from promolens.plans.serve import get_answers_table
from tests.campaigns import make_campaign, make_campaign_with_known_effects
from tests.comparisons import area_under_roc, to_pandas


def test_release_reports_all_candidates_and_serves_best_models(
    spark, planted_result, planted_outputs
):
    report = planted_result("release_tuned_models")
    release_dir = str(planted_outputs / "release_tuned_models")
    for (role, _), group in report[report.loss != "constant"].groupby(
        ["role", "scope"]
    ):
        losses = (
            ["logistic"] if role == "completion" else ["squared", "gamma", "tweedie"]
        )
        assert group.loss.value_counts().to_dict() == dict.fromkeys(losses, 12)
        lower_is_better = role != "completion"
        ranked = group.sort_values(
            ["valid_score", "setting"], ascending=[lower_is_better, True]
        )
        assert ranked.is_best.tolist() == [True] + [False] * (len(group) - 1)

    best_models = report[report.is_best]
    num_responses = (
        get_answers_table(spark, release_dir).read().where("route != 'default'").count()
    )
    assert best_models.groupby("role").answers.sum().tolist() == [num_responses] * 3
    assert report[~report.is_best][["test_score", "answers"]].isna().all(axis=None)
    assert best_models[best_models.role == "completion"].test_score.item() > 0.7

    store = ModelStore(spark, f"{release_dir}/models")
    saved = {(model.role, model.scope): model.setting for model in store.load()}
    assert len(saved) == len(best_models)
    for row in best_models.itertuples():
        assert saved[row.role, row.scope] == (
            "mean" if row.loss == "constant" else row.setting
        )
    num_spend_candidates = report.loss.isin(["squared", "gamma", "tweedie"]).sum()
    assert store.search(SPEND_SEARCH).count() == 3 * num_spend_candidates


def test_backtest_recovers_known_effects_without_data_leakage(
    spark, planted_result, tmp_path
):
    sends = planted_result("backtest_recommendations")
    scored = sends[sends.probability.notna()]
    assert sends.time_rec.min() >= 360
    assert "unlisted" in set(sends.offer_id) - set(scored.offer_id)
    assert area_under_roc(scored.success, scored.probability) > 0.85

    tables = make_campaign_with_known_effects()
    events = tables["offer_events"]
    tables["offer_events"] = [
        row for row in events if row[2] < 360 or row[1] == "offer received"
    ]
    censored_df, by_rank = backtest_recommendations(
        make_campaign(spark, **tables), str(tmp_path)
    )
    joined = sends.merge(to_pandas(censored_df), on=["person", "offer_id", "time_rec"])
    assert len(joined) == len(sends) == sum(row.sends for row in by_rank.collect())
    assert {row.observed_rate for row in by_rank.collect()} == {0}
    for column in ("probability", "expected_uplift", "offer_rank"):
        expected = pytest.approx(joined[f"{column}_y"].to_numpy(), nan_ok=True)
        assert joined[f"{column}_x"].to_numpy() == expected
