from functools import partial

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.regression import DecisionTreeRegressor

from promolens.models import newton
from promolens.models.candidates import Candidate, forest_regressor, grid
from promolens.models.completion import CompletionTrainer, completion_predictions
from promolens.models.diagnostics import calibration, feature_importances
from promolens.models.linear import LinearLearner
from promolens.models.logistic import LogisticLearner
from promolens.models.spend import SpendTrainer, label_baseline_spend, label_offer_spend
from promolens.models.spend_fits import ScopeVectors, summarise_scopes
from promolens.models.store import COMPLETION, OFFER_SPEND, ModelStore
from promolens.plans.campaign import Campaign
from promolens.plans.train import (
    TrainingSettings,
    compare_model_sets,
    own_rows,
    train_models,
)
from tests.comparisons import area_under_roc, assert_same_rows, to_pandas


@pytest.fixture(scope="module")
def campaign(spark, planted_folder):
    return Campaign.read(spark, planted_folder, reuse_timeline=True)


@pytest.fixture(scope="module")
def training(campaign):
    return train_models(campaign)


@pytest.fixture(scope="module")
def spend_trainer(campaign):
    return SpendTrainer(
        label_offer_spend(campaign.offer_spend_rows),
        label_baseline_spend(campaign.baseline_spend_rows),
    )


def test_completion_model_beats_offer_rate_baseline_on_test_split(training):
    predictions = to_pandas(training.completion_predictions())
    test = predictions[predictions.split == "test"]
    offer_rates = (
        predictions[predictions.split == "train"].groupby("offer_id").success.mean()
    )
    baseline_auc = area_under_roc(test.success, test.offer_id.map(offer_rates))
    assert area_under_roc(test.success, test.probability) > max(
        0.85, baseline_auc + 0.15
    )
    assert (predictions.predicted == (predictions.probability > 0.5)).all()


def test_spend_models_have_high_test_r2_and_rare_offers_fall_back_to_mean(training):
    test_scores_df = training.scores().where("metric = 'r2' AND split = 'test'")
    r2 = dict(test_scores_df.select("scope", "value").collect())
    assert min(r2["twin-young"], r2["twin-old"], r2["all"]) > 0.85
    rare_offer = to_pandas(training.spend_predictions().where("offer_id = 'rare'"))
    mean = rare_offer[rare_offer.split == "train"].amount.mean()
    assert list(rare_offer.predicted) == pytest.approx([mean] * len(rare_offer))


def test_feature_importances_rank_true_predictors_first(spark, campaign, training):
    report = to_pandas(
        feature_importances(spark, training.models, partial(own_rows, campaign))
    )
    importances_by_model = (
        report.set_index("feature").groupby(["role", "scope"]).importance
    )
    assert list(importances_by_model.sum()) == pytest.approx([1] * 5)
    assert list(importances_by_model.idxmax()) == [
        "income",
        "age",
        "constant",
        "income",
        "income",
    ]


def test_calibration_detects_biased_probabilities(training):
    def get_max_abs_z_score(predictions_df):
        return to_pandas(calibration(predictions_df)).z_score.abs().max()

    test_df = training.completion_predictions().where("split = 'test'")
    assert get_max_abs_z_score(test_df) < 4
    assert (
        get_max_abs_z_score(test_df.withColumn("probability", test_df.probability / 2))
        > 6
    )


def test_training_is_independent_of_input_order_and_partitioning(campaign, training):
    shuffled = Campaign(
        campaign.spark, lambda name: campaign.table(name).repartition(5), True
    )
    diff_df = compare_model_sets(
        campaign, training.models, train_models(shuffled).models
    )
    assert [row.n_changed for row in diff_df.collect()] == [0] * 5


def test_model_store_round_trip_preserves_predictions_and_save_overwrites(
    spark, campaign, training, tmp_path
):
    training.save(str(tmp_path))
    store = ModelStore(spark, str(tmp_path))
    report_df = compare_model_sets(campaign, training.models, store.load())
    assert_same_rows(
        report_df.select("role", "scope", "n_inputs", "n_changed"),
        [
            ("completion", "all", 12 + 13 * 4, 0),
            ("baseline_spend", "all", 7, 0),
            *[
                ("offer_spend", offer, 12, 0)
                for offer in ("twin-young", "twin-old", "rare")
            ],
        ],
    )
    assert_same_rows(store.scores(), training.scores())

    linear_settings = TrainingSettings(
        classifiers=[Candidate("logistic", LogisticLearner())],
        regressors=[Candidate("gamma", LinearLearner("gamma"))],
    )
    new_models = train_models(
        campaign, linear_settings, [COMPLETION, OFFER_SPEND]
    ).models
    store.save(new_models)
    reloaded = store.load()
    assert reloaded.baseline_spend is None
    assert (
        compare_model_sets(campaign, new_models, reloaded)
        .where("n_changed > 0")
        .isEmpty()
    )
    diff_from_original_df = compare_model_sets(campaign, training.models, reloaded)
    assert diff_from_original_df.where("n_changed > 0").count() == 3


def test_all_classifiers_are_compared_on_the_same_rows(campaign):
    with CompletionTrainer(campaign.stored_features) as trainer:
        report = to_pandas(trainer.compare())
    assert sorted(report.model) == sorted(["logistic", "forest", "boosted"] * 2)
    totals = report.groupby("model")[["tp", "fp", "fn", "tn"]].sum()
    assert (
        set(totals.sum(axis=1))
        == set(report.n_rows)
        == {campaign.stored_features.count()}
    )
    assert set(totals.tp + totals.fn) == set(report.n_successes)
    assert report.auc_score.min() > 0.8


def test_tuning_selects_classifier_with_best_f1_from_custom_grid(campaign):
    candidates = grid("tree", DecisionTreeClassifier(seed=1), maxDepth=[0, 3])
    with CompletionTrainer(campaign.stored_features) as trainer:
        cv_results_df, model = trainer.tune(candidates)
    folds = to_pandas(cv_results_df)
    assert model.setting == "tree(maxDepth=3)"
    assert list(folds[folds.is_best].setting) == [model.setting] * 3
    train_row_count = trainer.rows.where("split = 'train'").count()
    assert set(folds.groupby("setting").n_valid.sum()) == {train_row_count}


def test_tuning_rejects_duplicate_candidate_names(spend_trainer):
    with pytest.raises(ValueError, match="distinct names"):
        spend_trainer.tune(
            [Candidate("x", LinearLearner(loss)) for loss in ("gamma", "tweedie")]
        )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_input_predicts_that_class_with_probability_one(campaign, label):
    with CompletionTrainer(
        campaign.stored_features.where(f"success = {label}")
    ) as trainer:
        predictions_df = completion_predictions(trainer.fit(), trainer.rows)
    assert_same_rows(
        predictions_df.select("probability", "predicted").distinct(), [(label, label)]
    )


def test_completion_trainer_supports_single_offer(campaign):
    with CompletionTrainer(
        campaign.stored_features.where("offer_id = 'twin-young'")
    ) as trainer:
        predictions = to_pandas(completion_predictions(trainer.fit(), trainer.rows))
    assert area_under_roc(predictions.success, predictions.probability) > 0.85


def test_spend_models_are_compared_in_every_scope_with_enough_rows(spend_trainer):
    report = to_pandas(spend_trainer.compare())
    assert set(report.scope) == {"twin-young", "twin-old", "baseline"}
    assert (report.n_train + report.n_test == report.n_rows).all()
    assert report.test_r2.min() > 0.8
    train_r2 = report.pivot(index="scope", columns="model", values="train_r2")
    assert set(train_r2.columns) == {"linear", "ridge", "gamma", "forest"}
    assert (train_r2.ridge <= train_r2.linear).all()


def test_tuning_selects_lowest_error_regressor_per_scope_from_custom_grid(
    spend_trainer,
):
    candidates = [
        *grid("tree", DecisionTreeRegressor(seed=1), maxDepth=[1]),
        Candidate("tweedie", LinearLearner("tweedie")),
    ]
    cv_results_df, models = spend_trainer.tune(candidates)
    folds = to_pandas(cv_results_df)
    assert len(folds) == 3 * 2 * 3
    assert set(folds[folds.is_best].loss) == {"tweedie"}
    assert folds.groupby(["scope", "fold"]).n_valid.nunique().max() == 1
    assert {model.scope: model.setting for model in models} == {
        "twin-young": "tweedie",
        "twin-old": "tweedie",
        "all": "tweedie",
        "rare": "mean",
    }


def test_spend_training_does_not_leak_test_data(campaign):
    df = label_offer_spend(campaign.offer_spend_rows)
    corrupted_df = df.selectExpr(
        "* EXCEPT (amount)", "if(split = 'test', 1e6, amount) AS amount"
    )
    trainer = SpendTrainer(corrupted_df)
    for candidate in (forest_regressor(), Candidate("linear", LinearLearner())):
        assert (
            to_pandas(trainer.predictions(trainer.fit(candidate))).predicted.max() < 100
        )


def test_scope_without_training_rows_or_positive_amounts_falls_back_to_mean(campaign):
    df = label_offer_spend(campaign.offer_spend_rows)
    test_only_df = df.where("scope = 'twin-young' AND split = 'test'")
    refunds_df = df.where("scope = 'twin-old'").selectExpr(
        "* EXCEPT (amount)", "-amount AS amount"
    )
    trainer = SpendTrainer(test_only_df, refunds_df)
    predictions = to_pandas(trainer.predictions(trainer.fit()))
    assert set(predictions[predictions.scope == "twin-young"].split) == {"train"}
    for _, scope_rows in predictions.groupby("scope"):
        mean = scope_rows[scope_rows.split == "train"].amount.mean()
        assert list(scope_rows.predicted) == pytest.approx([mean] * len(scope_rows))


def test_non_converging_candidate_is_dropped_and_logged(
    spend_trainer, monkeypatch, caplog
):
    monkeypatch.setattr(newton, "MAX_PASSES", 2)
    candidates = [Candidate(loss, LinearLearner(loss)) for loss in ("squared", "gamma")]
    cv_results_df, models = spend_trainer.tune(candidates)
    assert {row.setting for row in cv_results_df.collect()} == {"squared"}
    assert {model.setting for model in models} == {"squared", "mean"}
    assert "gamma did not converge for twin-old" in caplog.text


def test_tasks_per_fit_sets_partition_count(spend_trainer):
    with ScopeVectors(spend_trainer.rows, tasks_per_fit=5) as vectors:
        largest_scope = max(
            summarise_scopes(spend_trainer.rows), key=lambda scope: scope.size
        )
        assert (
            vectors.of(largest_scope)
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            == 5
        )
