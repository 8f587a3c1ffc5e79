"""Queries that build training data and fit, tune, evaluate and save models."""

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from promolens.models import (
    completion,
    diagnostics,
    metrics,
    mixture,
    offer_regressions,
    spend,
    splits,
)
from promolens.models.candidates import Candidate, forest_classifier, forest_regressor
from promolens.models.design import CompletionDesign
from promolens.models.linear import LinearLearner
from promolens.models.store import (
    BASELINE_SPEND,
    COMPLETION,
    COMPLETION_SEARCH,
    OFFER_SPEND,
    ROLES,
    SPEND_SEARCH,
    ModelSet,
    ModelStore,
)
from promolens.operators.attribution import RECEIPT_KEY
from promolens.plans.campaign import Campaign
from promolens.plans.train import (
    TUNED,
    Training,
    TrainingSettings,
    compare_model_sets,
    evaluate_models,
    own_rows,
    train_models,
)
from promolens.sources.scratch import new_scratch_path
from promolens.sources.tables import VersionStore, save_table

_OFFER_PREDICTIONS = [*RECEIPT_KEY, "amount", "split", "predicted"]


def completion_design_matrix(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Return the non-zero design matrix entries per receipt and save the ordered term list."""
    features = Campaign.read(spark, folder).stored_features
    design = CompletionDesign.of(features)
    with VersionStore(
        spark, output_folder or new_scratch_path(spark, "design")
    ).publish() as version:
        version.folder.write_json("terms.json", design.terms)
    return design.nonzero_terms(features)


def offer_spend_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spend models' training data: completed offers, excluding high-spend outliers."""
    return Campaign.read(spark, folder).offer_spend_rows


def baseline_spend_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's mean organic spend, excluding the top decile."""
    return Campaign.read(spark, folder).baseline_spend_rows


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign receipts to a deterministic 80/20 train/test split."""
    features = Campaign.read(spark, folder).features
    return splits.holdout_split(features, RECEIPT_KEY).select(
        *RECEIPT_KEY, "success", "split"
    )


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute benchmark metrics using each customer's prior completion rate as the prediction."""
    features = Campaign.read(spark, folder).features
    return metrics.classification_metrics_by_offer(
        features, "success", "percent_comp_prior"
    )


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute benchmark metrics using each customer's mean prior purchase as the prediction."""
    scoped_df = metrics.with_overall_scope(
        Campaign.read(spark, folder).offer_spend_rows
    )
    return metrics.regression_metrics(
        scoped_df, ["scope"], "amount", "avg_purch_amt_prior"
    )


def fit_logistic_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic completion model and return its coefficients by offer and customer feature."""
    return completion.logistic_coefficients(
        Campaign.read(spark, folder).stored_features
    )


def fit_forest_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a random forest and predict completion probability for training and test receipts."""
    settings = TrainingSettings(classifiers=[forest_classifier()])
    training = train_models(Campaign.read(spark, folder), settings, [COMPLETION])
    return training.completion_predictions()


def compare_completion_models(
    spark: SparkSession, folder: str, candidates: Sequence[Candidate] | None = None
) -> DataFrame:
    """Compare the training and test scores of candidate completion classifiers."""
    with completion.CompletionTrainer(
        Campaign.read(spark, folder).stored_features
    ) as trainer:
        return trainer.compare(candidates)


def tune_completion_model(
    spark: SparkSession,
    folder: str,
    candidates: Sequence[Candidate] = (),
    output_folder: str | None = None,
) -> DataFrame:
    """Return cross-validation scores per candidate classifier; refit and save the best by F1."""
    settings = TrainingSettings(tune=True, classifiers=candidates)
    training = _train_and_save(
        Campaign.read(spark, folder), settings, [COMPLETION], output_folder
    )
    return training.searches[COMPLETION_SEARCH]


def _fit_per_offer(
    df: DataFrame,
    learners: Mapping[str, LinearLearner],
    min_rows: int,
    output_folder: str | None,
) -> DataFrame:
    weights = offer_regressions.fit_offer_regressions(df, learners, min_rows)
    saved_weights = save_table(
        weights, output_folder or new_scratch_path(df.sparkSession, "weights")
    )
    return offer_regressions.add_fitted_values(df, saved_weights, list(learners))


def fit_linear_spend(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Fit least-squares and ridge regressions of spend per offer and save the weights."""
    spend_df = Campaign.read(spark, folder).offer_spend_rows
    return _fit_per_offer(
        spend_df, offer_regressions.LEAST_SQUARES_LEARNERS, 1, output_folder
    )


def fit_skewed_spend(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Fit Gamma and Tweedie regressions of positive spend per offer and save the weights."""
    return _fit_per_offer(
        Campaign.read(spark, folder).offer_spend_rows.filter("amount > 0"),
        offer_regressions.SKEWED_LOSS_LEARNERS,
        offer_regressions.MIN_ROWS_FOR_SKEWED_FIT,
        output_folder,
    )


def fit_forest_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a random forest per offer and predict spend for its training and test rows."""
    labelled_df = spend.label_offer_spend(Campaign.read(spark, folder).offer_spend_rows)
    trainer = spend.SpendTrainer(labelled_df)
    models = trainer.fit(forest_regressor())
    return trainer.predictions(models, clip=True).select(*_OFFER_PREDICTIONS)


def spend_mixture_by_offer(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a mixture model with low-spend and high-spend components for each offer."""
    return mixture.spend_mixture_by_offer(Campaign.read(spark, folder).offer_spend_rows)


def compare_spend_models(
    spark: SparkSession, folder: str, candidates: Sequence[Candidate] | None = None
) -> DataFrame:
    """Compare candidate spend models' training and test errors, per offer and for the baseline."""
    campaign = Campaign.read(spark, folder, reuse_timeline=True)
    trainer = spend.SpendTrainer(
        spend.label_offer_spend(campaign.offer_spend_rows),
        spend.label_baseline_spend(campaign.baseline_spend_rows),
    )
    return trainer.compare(candidates)


def tune_spend_models(
    spark: SparkSession,
    folder: str,
    candidates: Sequence[Candidate] = (),
    output_folder: str | None = None,
) -> DataFrame:
    """Return cross-validation errors per candidate regressor; refit and save the best per scope."""
    campaign = Campaign.read(spark, folder, reuse_timeline=True)
    settings = TrainingSettings(tune=True, regressors=candidates)
    training = _train_and_save(
        campaign, settings, [OFFER_SPEND, BASELINE_SPEND], output_folder
    )
    return training.searches[SPEND_SEARCH]


def _train_and_save(
    campaign: Campaign,
    settings: TrainingSettings,
    roles: Collection[str],
    output_folder: str | None,
) -> Training:
    training = train_models(campaign, settings, roles)
    training.save(output_folder or new_scratch_path(training.spark, "models"))
    return training


def train_completion_model(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    settings: TrainingSettings = TUNED,
) -> DataFrame:
    """Tune, evaluate and save the completion model, and return its prediction for each receipt."""
    training = _train_and_save(
        Campaign.read(spark, folder), settings, [COMPLETION], output_folder
    )
    return training.completion_predictions()


def train_offer_spend_models(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    settings: TrainingSettings = TUNED,
) -> DataFrame:
    """Tune, evaluate and save each offer's spend model, and return its predictions."""
    training = _train_and_save(
        Campaign.read(spark, folder), settings, [OFFER_SPEND], output_folder
    )
    return training.spend_predictions().select(*_OFFER_PREDICTIONS)


def train_baseline_spend_model(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    settings: TrainingSettings = TUNED,
) -> DataFrame:
    """Tune, evaluate and save the baseline (no-offer) spend model, and return its predictions."""
    campaign = Campaign.read(spark, folder)
    training = _train_and_save(campaign, settings, [BASELINE_SPEND], output_folder)
    return training.spend_predictions().select("person", "amount", "split", "predicted")


def _models(
    campaign: Campaign, models_folder: str | None, roles: Collection[str]
) -> ModelSet:
    if models_folder is None:
        return train_models(campaign, roles=roles, evaluate=False).models
    return ModelStore(campaign.spark, models_folder).load()


def train_and_evaluate(
    spark: SparkSession, folder: str, models_folder: str | None = None
) -> DataFrame:
    """Return training and test metrics for saved or newly trained models."""
    campaign = Campaign.read(spark, folder, reuse_timeline=True)
    if models_folder is None:
        return train_models(campaign).scores()
    return evaluate_models(campaign, ModelStore(spark, models_folder).load()).scores()


def completion_calibration(
    spark: SparkSession, folder: str, models_folder: str | None = None
) -> DataFrame:
    """Compare predicted and observed completion rates on the test set for a saved or new model."""
    campaign = Campaign.read(spark, folder)
    model = _models(campaign, models_folder, [COMPLETION]).completion
    test_df = completion.labelled_receipts(campaign.stored_features).filter(
        "split = 'test'"
    )
    return diagnostics.calibration(completion.completion_predictions(model, test_df))


def feature_importances(
    spark: SparkSession, folder: str, models_folder: str | None = None
) -> DataFrame:
    """Return feature importances for saved or newly trained completion and spend models."""
    campaign = Campaign.read(spark, folder, reuse_timeline=True)
    models = _models(campaign, models_folder, ROLES)
    return diagnostics.feature_importances(spark, models, partial(own_rows, campaign))


def reload_saved_models(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Save and reload all models, and count the predictions that differ after the round trip."""
    campaign = Campaign.read(spark, folder, reuse_timeline=True)
    output_folder = output_folder or new_scratch_path(spark, "models")
    fitted_models = train_models(campaign, evaluate=False).models
    ModelStore(spark, output_folder).save(fitted_models)
    return compare_model_sets(
        campaign, fitted_models, ModelStore(spark, output_folder).load()
    )
