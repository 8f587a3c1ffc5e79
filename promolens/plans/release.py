"""Release models: run each grid search once, save the best models and use them to serve requests."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from promolens.functions.expressions import aliased_columns
from promolens.functions.frames import literal_table, union_all
from promolens.models.candidates import (
    Candidate,
    full_classifier_grid,
    full_regressor_grid,
)
from promolens.models.linear import LinearPredictor
from promolens.models.spend import MEAN_SETTING
from promolens.models.spend_fits import BASELINE_LABEL
from promolens.models.store import (
    ALL_OFFERS,
    BASELINE_SPEND,
    COMPLETION,
    COMPLETION_SEARCH,
    OFFER_SPEND,
    SPEND_SEARCH,
    Model,
    ModelSet,
    ModelStore,
)
from promolens.plans.campaign import Campaign
from promolens.plans.serve import deploy, recommend_offers
from promolens.plans.train import TrainingSettings, evaluate_models
from promolens.settings import HORIZON_HOURS, SCORING_DATE
from promolens.sources.tables import save_table

_MODEL_KEY = ["role", "scope"]


def build_full_search_settings(
    classifiers: Sequence[Candidate] = (), regressors: Sequence[Candidate] = ()
) -> TrainingSettings:
    """Build grid search settings, defaulting to 12 candidates for completion and 36 for spend."""
    return TrainingSettings(
        True, classifiers or full_classifier_grid(), regressors or full_regressor_grid()
    )


def release_tuned_models(
    campaign: Campaign,
    output_folder: str,
    settings: TrainingSettings,
    scoring_date: date = SCORING_DATE,
    horizon_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Tune, save, reload and serve the models, then save and return the ``release`` report.

    ``models`` holds the refitted best models and per-fold search results, and ``scores`` their
    training and test metrics, computed after reloading. The report has a row per model and setting
    with its mean validation F1 (completion) or MSE (spend). The best setting also has the same
    metric on the test set, and the number of responses it contributed to as ``answers``. A model
    with insufficient training data has the single setting 'constant'.
    """
    if not settings.tune:
        raise ValueError("A release needs settings that tune.")
    tables_folder, models_folder = deploy(campaign, output_folder, settings)
    store = ModelStore(campaign.spark, models_folder)
    models = store.load()
    scores = evaluate_models(campaign, models, settings.seed).scores()
    scores = save_table(scores, f"{output_folder}/scores")
    requests = campaign.table("offer_requests")
    responses = recommend_offers(
        requests,
        tables_folder,
        models_folder,
        output_folder,
        scoring_date,
        horizon_hours,
    )
    report = _build_report(
        _load_search_results(campaign.spark, store, models), scores, responses
    )
    return save_table(report, f"{output_folder}/release")


def _is_constant(model: Model) -> bool:
    if model.role == COMPLETION:
        return isinstance(model.predictor, LinearPredictor)
    return model.setting == MEAN_SETTING


def _load_search_results(
    spark: SparkSession, store: ModelStore, models: ModelSet
) -> DataFrame:
    """Load each saved model's candidate settings with ``loss``, ``valid_score`` and ``is_best``."""
    completion_folds = store.search(COMPLETION_SEARCH).selectExpr(
        f"'{COMPLETION}' AS role",
        f"'{ALL_OFFERS}' AS scope",
        "setting",
        "'logistic' AS loss",
        "is_best",
        "-valid_f1 AS cost",
    )
    spend_folds = store.search(SPEND_SEARCH).selectExpr(
        f"if(scope = '{BASELINE_LABEL}', '{BASELINE_SPEND}', '{OFFER_SPEND}') AS role",
        f"if(scope = '{BASELINE_LABEL}', '{ALL_OFFERS}', scope) AS scope",
        "setting",
        "loss",
        "is_best",
        "valid_mse AS cost",
    )
    # Sum in the same order as the grid search, so floating-point rounding preserves its ties.
    total_cost = (
        "aggregate(sort_array(collect_list(cost)), 0D, (total, x) -> total + x)"
    )
    cv_scores = (
        union_all([completion_folds, spend_folds])
        .groupBy(*_MODEL_KEY, "setting", "loss", "is_best")
        .agg(
            *aliased_columns(
                valid_score=f"try_divide(abs({total_cost}), count(cost))",
                constant="false",
            )
        )
    )
    saved_models = literal_table(
        spark,
        [
            {"role": m.role, "scope": m.scope, "constant": _is_constant(m)}
            for m in models
        ],
        "role STRING, scope STRING, constant BOOLEAN",
    )
    fallback = {"setting": "constant", "loss": "constant", "is_best": True}
    return saved_models.join(cv_scores, [*_MODEL_KEY, "constant"], "left").fillna(
        fallback
    )


def _build_report(
    search_results: DataFrame, scores: DataFrame, responses: DataFrame
) -> DataFrame:
    model_metrics = scores.groupBy(*_MODEL_KEY).agg(
        *aliased_columns(
            n_rows="bigint(sum(value) FILTER (WHERE metric = 'n'))",
            test_score="max(value) FILTER (WHERE split = 'test' AND metric IN ('f1', 'mse'))",
        )
    )
    models_used_expr = f"""
        stack(3, '{COMPLETION}', '{ALL_OFFERS}', '{BASELINE_SPEND}', '{ALL_OFFERS}',
              '{OFFER_SPEND}', offer_id) AS (role, scope)
    """
    model_usage = responses.filter("route != 'default'").selectExpr(models_used_expr)
    return (
        search_results.join(model_metrics, _MODEL_KEY)
        .join(model_usage.groupBy(*_MODEL_KEY).count(), _MODEL_KEY, "left")
        .selectExpr(
            *_MODEL_KEY,
            "setting",
            "loss",
            "n_rows",
            "valid_score",
            "is_best",
            "if(is_best, test_score, NULL) AS test_score",
            "if(is_best, coalesce(count, 0), NULL) AS answers",
        )
    )
