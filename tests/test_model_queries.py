"""End-to-end tests of the built-in model queries on a synthetic campaign with known effects."""

import json
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from promolens.models.candidates import Candidate
from promolens.models.linear import LinearLearner
from promolens.models.logistic import LogisticLearner
from promolens.models.offer_regressions import WEIGHTS_SCHEMA
from promolens.models.store import COMPLETION_SEARCH, SPEND_SEARCH, ModelStore
from promolens.operators.features import FEATURES
from promolens.plans.campaign import Campaign
from promolens.plans.train import TrainingSettings, train_models
from promolens.queries import modelling, recommendation, sql
from promolens.queries.directory import all_queries
from promolens.sources.tables import SavedTable
from tests.campaigns import (
    make_campaign_with_known_effects,
    parse_scenario,
    write_inputs,
)
from tests.comparisons import area_under_roc, assert_same_rows, to_pandas

QUERIES_WITHOUT_SQL = sorted(all_queries().keys() - set(sql.names()), reverse=True)


@pytest.fixture
def small_search(spark):
    stump = Candidate("stump", DecisionTreeRegressor(maxDepth=1))
    return TrainingSettings(
        True, regressors=[stump, Candidate("gamma", LinearLearner("gamma"))]
    )


def _get_test_split(pdf):
    return pdf[pdf.split == "test"]


def _r_squared(pdf, prediction_col="predicted"):
    return 1 - ((pdf.amount - pdf[prediction_col]) ** 2).mean() / pdf.amount.var()


@pytest.fixture(scope="module")
def all_results(planted_result):
    """Precompute the query results concurrently. A failed query raises again in its own test."""
    with ThreadPoolExecutor(4) as pool:
        for name in QUERIES_WITHOUT_SQL:
            pool.submit(planted_result, name)
    return planted_result


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_has_expected_schema_and_key(all_results, name):
    assert len(all_results(name)) > 0 or name.startswith("ingest_")


def test_tuned_completion_model_is_saved_with_metrics_and_scores_members(
    spark, planted_folder, planted_result, planted_outputs
):
    test_pdf = _get_test_split(planted_result("train_completion_model"))
    model_dir = str(planted_outputs / "train_completion_model")
    auc = area_under_roc(test_pdf.success, test_pdf.probability)
    assert auc > 0.85
    metrics_df = ModelStore(spark, model_dir).scores().where("split = 'test'")
    metrics = dict(metrics_df.select("metric", "value").collect())
    assert metrics["auc_score"] == pytest.approx(auc)
    assert metrics["precision"] == pytest.approx(
        test_pdf[test_pdf.predicted == 1].success.mean()
    )

    predictions = to_pandas(
        recommendation.score_completion(spark, planted_folder, model_dir)
    )
    mean_probabilities = predictions.groupby("offer_id").probability.mean()
    assert mean_probabilities["twin-young"] > mean_probabilities["twin-old"] + 0.1


def test_completion_forest_achieves_high_auc(planted_result):
    test_pdf = _get_test_split(planted_result("fit_forest_completion"))
    assert area_under_roc(test_pdf.success, test_pdf.probability) > 0.85


@pytest.mark.parametrize(
    ("query", "settings"),
    [
        (
            modelling.train_offer_spend_models,
            {"twin-young": "gamma", "twin-old": "gamma", "rare": "mean"},
        ),
        (modelling.train_baseline_spend_model, {"all": "gamma"}),
    ],
)
def test_tuned_spend_models_are_saved_by_scope(
    spark, planted_folder, tmp_path, small_search, query, settings
):
    predictions = to_pandas(query(spark, planted_folder, str(tmp_path), small_search))
    assert _r_squared(_get_test_split(predictions)) > 0.85
    manifest = ModelStore(spark, str(tmp_path)).manifest()
    assert {entry["scope"]: entry["setting"] for entry in manifest} == settings


def test_spend_forest_predictions_stay_within_training_range_per_offer(planted_result):
    predictions = planted_result("fit_forest_spend")
    assert _r_squared(predictions[predictions.split == "test"]) > 0.85
    for _, offer_pdf in predictions.groupby("offer_id"):
        train_amounts = offer_pdf[offer_pdf.split == "train"].amount
        assert offer_pdf.predicted.between(
            train_amounts.min(), train_amounts.max()
        ).all()


def test_saved_linear_weights_recover_true_slope(spark, planted_folder, tmp_path):
    fitted = to_pandas(modelling.fit_linear_spend(spark, planted_folder, str(tmp_path)))
    assert _r_squared(fitted, "ridge_fit") > 0.95
    weights_df = (
        SavedTable(spark, str(tmp_path), WEIGHTS_SCHEMA)
        .read()
        .where("offer_id != 'rare'")
    )
    weights = {(row.offer_id, row.model): row.weights for row in weights_df.collect()}
    # Prior spend is about income / 10,000, so the slope is split across these collinear features.
    slopes = [
        coefs["income"] + coefs["avg_purch_amt_prior"] / 10000
        for coefs in weights.values()
    ]
    assert slopes == pytest.approx([1 / 8000] * 4, rel=0.05)

    spend_pdf = to_pandas(modelling.offer_spend_rows(spark, planted_folder))
    for offer in ("twin-young", "twin-old"):
        subset = spend_pdf[spend_pdf.offer_id == offer]
        ols_weights = np.linalg.lstsq(
            subset[FEATURES] - subset[FEATURES].mean(), subset.amount
        )[0]
        assert [
            weights[offer, "linear_fit"][name] for name in ("age", "income")
        ] == pytest.approx(ols_weights[:2])


def test_saved_terms_match_design_matrix_columns(spark, planted_folder, tmp_path):
    design_df = modelling.completion_design_matrix(spark, planted_folder, str(tmp_path))
    (terms,) = [json.loads(file.read_text()) for file in tmp_path.glob("*/terms.json")]
    assert len(terms) == 12 + 13 * 4
    used_terms = design_df.select("term_index", "term").distinct().collect()
    assert all(terms[index] == term for index, term in used_terms)


@pytest.mark.parametrize(
    ("name", "search"),
    [("tune_completion_model", COMPLETION_SEARCH), ("tune_spend_models", SPEND_SEARCH)],
)
def test_search_saves_cv_results_and_refitted_best_models(
    spark, planted_result, planted_outputs, name, search
):
    cv_results = planted_result(name)
    store = ModelStore(spark, str(planted_outputs / name))
    assert_same_rows(store.search(search), cv_results.itertuples(index=False))
    best_settings = cv_results[cv_results.is_best & (cv_results.fold == 0)].setting
    refitted = [
        entry["setting"] for entry in store.manifest() if entry["setting"] != "mean"
    ]
    assert sorted(best_settings) == sorted(refitted)


def test_skewed_spend_models_exclude_refunds_and_predict_positive_amounts(
    spark, tmp_path
):
    tables = make_campaign_with_known_effects(customers=300)
    refund = parse_scenario(
        "c1", "R 700 twin-old; V 701 twin-old; C 702 twin-old; T 702 -5"
    )
    tables["offer_events"] += refund
    input_dir = write_inputs(spark, tmp_path, tables)
    assert (
        modelling.offer_spend_rows(spark, input_dir).where("amount = -5").count() == 1
    )
    fitted = to_pandas(modelling.fit_skewed_spend(spark, input_dir))
    assert fitted[["amount", "gamma_fit", "tweedie_fit"]].min(axis=None) > 0


def test_members_get_top_scored_offers_and_forecast_counts_match(planted_result):
    pairs = planted_result("score_spend_uplift").merge(
        planted_result("score_completion")
    )
    difficulty = pairs.offer_id.map({"twin-young": 2, "twin-old": 2, "rare": 50})
    pairs["expected"] = (pairs.uplift_rev - difficulty) * pairs.probability
    max_uplift = pairs[pairs.expected >= 0].groupby("person").expected.max()
    top_offers = (
        planted_result("recommend_all_customers")
        .query("offer_rank == 1")
        .set_index("person")
    )
    assert top_offers.expected_uplift.to_dict() == pytest.approx(max_uplift.to_dict())

    sends = planted_result("send_plan_forecast").set_index("offer_id").sends
    assert sends.sum() == pairs.person.nunique()
    assert sends["twin-old"] == (top_offers.offer_id == "twin-old").sum()
    response = planted_result("recommend_offers").query(
        "request_id == 1 and offer_rank == 1"
    )
    assert list(response.offer_id) == [top_offers.offer_id["c20"]]


def test_reload_preserves_predictions_and_holdout_split_is_consistent(planted_result):
    assert not planted_result("reload_saved_models").n_changed.any()
    split = planted_result("holdout_split")
    assert len(split.merge(planted_result("train_completion_model"))) == len(split)
    assert (split.split == "test").mean() == pytest.approx(0.2, abs=0.03)


def test_diagnostics_use_saved_linear_models(
    spark, planted_folder, tmp_path, monkeypatch
):
    settings = TrainingSettings(
        classifiers=[Candidate("logistic", LogisticLearner())],
        regressors=[Candidate("gamma", LinearLearner("gamma"))],
    )
    training = train_models(
        Campaign.read(spark, planted_folder, reuse_timeline=True), settings
    )
    training.save(str(tmp_path))
    monkeypatch.delattr(modelling, "train_models")
    query_args = spark, planted_folder, str(tmp_path)

    assert_same_rows(modelling.train_and_evaluate(*query_args), training.scores())
    overall = to_pandas(
        modelling.completion_calibration(*query_args).where("scope = 'all'")
    )
    assert (
        overall.n.sum()
        == training.completion_predictions().where("split = 'test'").count()
    )
    importances = to_pandas(modelling.feature_importances(*query_args)).set_index(
        "feature"
    )
    top_features = importances.groupby(["role", "scope"]).importance.idxmax()
    assert list(top_features) == ["income", "age", "constant", "income", "income"]
