"""Train, evaluate and save the recommendation models."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from promolens.functions.expressions import aliased_columns, string_literal
from promolens.functions.frames import literal_table, run_concurrently, union_all
from promolens.models.candidates import (
    Candidate,
    Parameters,
    production_classifiers,
    production_regressors,
)
from promolens.models.completion import (
    CompletionTrainer,
    completion_predictions,
    labelled_receipts,
)
from promolens.models.metrics import classification_metrics, regression_metrics
from promolens.models.scoring import predict
from promolens.models.spend import SpendTrainer, label_baseline_spend, label_offer_spend
from promolens.models.store import (
    ALL_OFFERS,
    BASELINE_SPEND,
    COMPLETION,
    COMPLETION_SEARCH,
    OFFER_SPEND,
    ROLES,
    SCORES,
    SCORES_SCHEMA,
    SPEND_SEARCH,
    Model,
    ModelSet,
    ModelStore,
)
from promolens.plans.campaign import CampaignTables
from promolens.settings import SEED
from promolens.sources.scratch import materialize

logger = logging.getLogger(__name__)

_PREDICTION_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TrainingSettings:
    """Model training configuration. Without ``tune``, the first candidate in each list is fitted.

    An empty list selects the library's small default model or, with ``tune``, its default grid.
    ``tasks_per_fit`` sets the number of tasks per tree fit; by default it depends on the row count.
    """

    tune: bool = False
    classifiers: Sequence[Candidate] = ()
    regressors: Sequence[Candidate] = ()
    seed: int = SEED
    tasks_per_fit: int | None = None

    @classmethod
    def production(
        cls,
        tune: bool = False,
        choices: Parameters | None = None,
        tasks_per_fit: int | None = None,
    ) -> "TrainingSettings":
        """Return settings for full-size ensembles.

        ``choices`` lists candidate values for any boosted-tree hyperparameter.
        """
        candidates = production_classifiers(tune, choices), production_regressors(
            tune, choices
        )
        return cls(tune, *candidates, tasks_per_fit=tasks_per_fit)

    def describe(self) -> dict:
        """Return all settings that affect the fitted models as a JSON-serializable dict."""
        candidates = {"classifiers": self.classifiers, "regressors": self.regressors}
        return vars(self) | {
            name: [c.describe() for c in candidates[name]] for name in candidates
        }


UNTUNED = TrainingSettings()
TUNED = TrainingSettings(tune=True)


@dataclass(frozen=True)
class Training:
    """Fitted models with their cross-validation results and any materialized predictions."""

    spark: SparkSession
    models: ModelSet
    searches: Mapping[str, DataFrame] = field(default_factory=dict)
    verdicts: DataFrame | None = None
    amounts: DataFrame | None = None

    def completion_predictions(self) -> DataFrame:
        """Return the completion model's predictions for all training and test receipts."""
        return self.verdicts

    def spend_predictions(self) -> DataFrame:
        """Return the spend models' predictions for all their training and test rows."""
        return self.amounts

    def scores(self) -> DataFrame:
        """Return each model's training and test metrics, one ``metric`` per row."""
        keys = ["role", "scope", "split"]
        reports = []
        if self.verdicts is not None:
            metadata_cols = [f"'{COMPLETION}' AS role", f"'{ALL_OFFERS}' AS scope"]
            predictions = self.verdicts.selectExpr("*", *metadata_cols)
            metrics = classification_metrics(
                predictions, keys, "success", "probability"
            )
            reports.append(metrics.selectExpr("*", "tp + fp + fn + tn AS n"))
        if self.amounts is not None:
            reports.append(
                regression_metrics(self.amounts, keys, "amount", "predicted")
            )
        unpivoted = [
            report.unpivot(keys, None, "metric", "value") for report in reports
        ]
        return union_all(unpivoted or [literal_table(self.spark, [], SCORES_SCHEMA)])

    def save(self, folder: str) -> None:
        """Save the models, search results and metrics, and log the metrics."""
        store = ModelStore(self.spark, folder)
        store.save(self.models, {SCORES: self.scores(), **self.searches})
        if logger.isEnabledFor(logging.INFO):
            for score in sorted(store.scores().collect(), key=lambda row: row[:-1]):
                logger.info("%s for %s, %s rows: %s = %s", *score)


def train_models(
    tables: CampaignTables,
    settings: TrainingSettings = UNTUNED,
    roles: Collection[str] = ROLES,
    evaluate: bool = True,
) -> Training:
    """Fit the models for the given roles, training completion and spend models concurrently.

    With ``evaluate``, training and test predictions are computed once and reused by later reports.
    """
    # Materialize the features up front so both training branches share one copy.
    features = tables.stored_features if COMPLETION in roles else None
    completion, spend = run_concurrently(
        tables.spark,
        [
            partial(_train_completion, tables.spark, features, settings, evaluate),
            partial(_train_spend, tables, roles, settings, evaluate),
        ],
    )
    models = ModelSet([*completion.models, *spend.models])
    for model in models:
        logger.info("Fitted %s for %s: %s", model.role, model.scope, model.setting)
    searches = {**completion.searches, **spend.searches}
    return Training(tables.spark, models, searches, completion.verdicts, spend.amounts)


def evaluate_models(
    tables: CampaignTables, models: ModelSet, seed: int = SEED
) -> Training:
    """Score a campaign's rows with saved models; ``seed`` should match the training seed."""
    predictions = completion_predictions(
        models.completion, labelled_receipts(tables.features, seed)
    )
    spend_trainer = _build_spend_trainer(
        tables, {model.role for model in models}, TrainingSettings(seed=seed)
    )
    return Training(
        tables.spark,
        models,
        verdicts=materialize(predictions) if models.completion else None,
        amounts=spend_trainer.predictions(models) if spend_trainer else None,
    )


def _train_completion(
    spark: SparkSession,
    features: DataFrame | None,
    settings: TrainingSettings,
    evaluate: bool,
) -> Training:
    if features is None:
        return Training(spark, ModelSet([]))
    searches = {}
    with CompletionTrainer(features, settings.seed, settings.tasks_per_fit) as trainer:
        if settings.tune:
            searches[COMPLETION_SEARCH], model = trainer.tune(settings.classifiers)
        else:
            model = trainer.fit(*settings.classifiers[:1])
        predictions = materialize(trainer.predictions(model)) if evaluate else None
    return Training(spark, ModelSet(filter(None, [model])), searches, predictions)


def _build_spend_trainer(
    tables: CampaignTables, roles: Collection[str], settings: TrainingSettings
) -> SpendTrainer | None:
    labelled = []
    if OFFER_SPEND in roles:
        labelled.append(label_offer_spend(tables.offer_spend_rows, settings.seed))
    if BASELINE_SPEND in roles:
        labelled.append(label_baseline_spend(tables.baseline_spend_rows, settings.seed))
    return (
        SpendTrainer(*labelled, tasks_per_fit=settings.tasks_per_fit)
        if labelled
        else None
    )


def _train_spend(
    tables: CampaignTables,
    roles: Collection[str],
    settings: TrainingSettings,
    evaluate: bool,
) -> Training:
    if (trainer := _build_spend_trainer(tables, roles, settings)) is None:
        return Training(tables.spark, ModelSet([]))
    searches = {}
    if settings.tune:
        searches[SPEND_SEARCH], models = trainer.tune(settings.regressors)
    else:
        models = trainer.fit(*settings.regressors[:1])
    predictions = materialize(trainer.predictions(models)) if evaluate else None
    return Training(tables.spark, ModelSet(models), searches, amounts=predictions)


def own_rows(tables: CampaignTables, model: Model) -> DataFrame:
    """Return the training and test rows for a model's role and scope."""
    if model.role == COMPLETION:
        return labelled_receipts(tables.stored_features)
    if model.role == OFFER_SPEND:
        return tables.offer_spend_rows.filter(
            f"offer_id = {string_literal(model.scope)}"
        )
    return tables.baseline_spend_rows


def compare_model_sets(
    tables: CampaignTables, before: ModelSet, after: ModelSet
) -> DataFrame:
    """Score each model's dataset with both model sets and count the predictions that differ."""
    previous_models = {(model.role, model.scope): model for model in before}
    schema = "role STRING, scope STRING, n_inputs INT, was DOUBLE, now DOUBLE"
    comparisons = [literal_table(tables.spark, [], schema)]
    for model in after:
        scored = predict(
            previous_models[model.role, model.scope], own_rows(tables, model), "was"
        )
        metadata_cols = aliased_columns(
            role=f"'{model.role}'",
            scope=string_literal(model.scope),
            n_inputs=str(len(model.inputs)),
        )
        comparisons.append(
            predict(model, scored, "now").select(*metadata_cols, "was", "now")
        )
    changed_count_expr = (
        f"count_if(NOT coalesce(abs(now - was) <= {_PREDICTION_TOLERANCE}, false))"
    )
    return (
        union_all(comparisons)
        .groupBy("role", "scope", "n_inputs")
        .agg(*aliased_columns(n_scored="count(*)", n_changed=changed_count_expr))
    )
