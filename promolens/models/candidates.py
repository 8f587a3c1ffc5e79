"""Candidate models, hyperparameter grids and best-model selection.

Every level of every tree is a Spark job, so the built-in queries explore with small ensembles.
Production models are built by :func:`production_classifiers` and :func:`production_regressors`,
and are sized at the point where validation loss plateaus. Any other ``pyspark.ml`` estimator
can be passed instead.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame

from promolens.models.linear import LinearLearner
from promolens.models.logistic import LogisticLearner
from promolens.settings import SEED

PRODUCTION_CLASSIFIER = {"maxIter": 40, "maxDepth": 3}
PRODUCTION_REGRESSOR = {"maxIter": 20, "maxDepth": 2}

Parameters = Mapping[str, Sequence[Any]]


@dataclass(frozen=True)
class Candidate:
    """A named model configuration. An estimator must keep its default column names."""

    name: str
    learner: Estimator | LinearLearner | LogisticLearner

    @property
    def loss(self) -> str:
        """The loss function that this candidate uses as a spend model."""
        if isinstance(self.learner, LinearLearner):
            return self.learner.loss
        for param_name in ("lossType", "family"):
            if self.learner.hasParam(param_name):
                return self.learner.getOrDefault(param_name)
        return "squared"

    def describe(self) -> str:
        """Return the name, learner type and parameters as a string that is stable across runs."""
        if not isinstance(self.learner, Estimator):
            return f"{self.name}: {self.learner!r}"
        explicit_params = filter(self.learner.isSet, self.learner.params)
        params = {
            param.name: self.learner.getOrDefault(param) for param in explicit_params
        }
        return f"{self.name}: {type(self.learner).__name__}({params})"


def grid(name: str, estimator: Estimator, **choices: Sequence[Any]) -> list[Candidate]:
    """Build one candidate for each combination of the parameter values in ``choices``."""
    candidates = []
    for values in product(*choices.values()):
        params = dict(zip(choices, values))
        params_text = ", ".join(
            f"{param_name}={value}" for param_name, value in params.items()
        )
        candidates.append(
            Candidate(f"{name}({params_text})", estimator.copy().setParams(**params))
        )
    return candidates


def index_by_name(candidates: Sequence[Candidate]) -> dict[str, Candidate]:
    """Index candidates by the name used in results. Names must be unique."""
    candidates_by_name = {candidate.name: candidate for candidate in candidates}
    if len(candidates_by_name) < len(candidates):
        raise ValueError("Candidates need distinct names.")
    return candidates_by_name


def mark_best(
    results: DataFrame, cost_expr: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Flag the folds of the ``setting`` with the lowest mean cost as ``is_best``, breaking ties by name."""
    # Sum costs in a fixed order so that floating-point rounding does not break ties between settings.
    setting_window = f"""OVER (PARTITION BY {', '.join([*group_cols, 'setting'])} ORDER BY {cost_expr}
                            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    best_setting = f"first(setting) OVER ({partition_clause} ORDER BY mean_cost NULLS LAST, setting)"
    return results.selectExpr(
        "*", f"avg({cost_expr}) {setting_window} AS mean_cost"
    ).selectExpr(*results.columns, f"setting = {best_setting} AS is_best")


def boosted_classifier() -> Candidate:
    """Return a gradient-boosted tree classifier, the model type used for recommendations.

    New customers have no history and so lie at the edge of the feature space. Without a
    minimum leaf size, a few outlier receipts there would determine all their scores.
    """
    estimator = GBTClassifier(
        maxIter=10, maxDepth=4, stepSize=0.3, minInstancesPerNode=20, seed=SEED
    )
    return Candidate("boosted", estimator)


def forest_classifier() -> Candidate:
    """Return a random forest classifier. Features are sparse, so each split considers a third of them."""
    estimator = RandomForestClassifier(
        numTrees=16,
        maxDepth=7,
        minInstancesPerNode=5,
        featureSubsetStrategy="onethird",
        seed=SEED,
    )
    return Candidate("forest", estimator)


def default_classifiers() -> list[Candidate]:
    """Return the default classifiers for model comparison."""
    return [
        Candidate("logistic", LogisticLearner()),
        forest_classifier(),
        boosted_classifier(),
    ]


def default_classifier_grid() -> list[Candidate]:
    """Return the default hyperparameter grid for classification."""
    return grid("boosted", boosted_classifier().learner, subsamplingRate=[0.75, 1.0])


def boosted_regressor() -> Candidate:
    """Return a gradient-boosted tree regressor with squared loss, the model type used without tuning."""
    estimator = GBTRegressor(
        maxIter=6, maxDepth=3, stepSize=0.25, minInstancesPerNode=8, seed=SEED
    )
    return Candidate("boosted", estimator)


def forest_regressor() -> Candidate:
    """Return a random forest regressor."""
    estimator = RandomForestRegressor(
        numTrees=20,
        maxDepth=6,
        minInstancesPerNode=4,
        featureSubsetStrategy="0.7",
        seed=SEED,
    )
    return Candidate("forest", estimator)


def default_regressors() -> list[Candidate]:
    """Return the default regressors for model comparison."""
    return [
        Candidate("linear", LinearLearner()),
        Candidate("ridge", LinearLearner(penalty=1.0)),
        Candidate("gamma", LinearLearner("gamma")),
        forest_regressor(),
    ]


def default_regressor_grid() -> list[Candidate]:
    """Return the default grid of losses and hyperparameters for regression."""
    return (
        grid("boosted", boosted_regressor().learner, subsamplingRate=[0.75, 1.0])
        + _log_linear_candidates()
    )


def _log_linear_candidates() -> list[Candidate]:
    losses = ("gamma", "tweedie")
    return [
        Candidate(f"log-linear(loss={loss})", LinearLearner(loss)) for loss in losses
    ]


def full_classifier_grid() -> list[Candidate]:
    """Return the default grid crossed with depth and step size, for twelve candidates in total."""
    choices = dict(subsamplingRate=[0.75, 1.0], maxDepth=[2, 3, 4], stepSize=[0.3, 0.5])
    return grid("boosted", boosted_classifier().learner, **choices)


def full_regressor_grid() -> list[Candidate]:
    """Return the default grid extended to twelve candidates per loss; squared loss uses trees and ridge."""
    estimator = boosted_regressor().learner
    penalties = (0.0, 0.1, 1.0, 10.0, 100.0, 1000.0)
    return [
        *grid("boosted", estimator, subsamplingRate=[0.75, 1.0], maxDepth=[2, 3]),
        *_linear_grid("ridge", "squared", penalties[2:]),
        *_linear_grid("log-linear", "gamma", penalties),
        *_linear_grid("log-linear", "tweedie", penalties),
    ]


def _linear_grid(name: str, loss: str, penalties: Sequence[float]) -> list[Candidate]:
    return [
        Candidate(
            f"{name}(loss={loss}, penalty={penalty}, log_inputs={log_inputs})",
            LinearLearner(loss, penalty, log_inputs),
        )
        for penalty, log_inputs in product(penalties, (False, True))
    ]


def _boosting_grid(
    estimator: Estimator, tune: bool, choices: Parameters | None
) -> list[Candidate]:
    """Build a grid with the estimator's current parameters first, plus nearby values when tuning."""
    depth = estimator.getMaxDepth()
    step_size = estimator.getStepSize()
    param_grid = {"maxIter": [estimator.getMaxIter()], "maxDepth": [depth]}
    if tune:
        param_grid |= dict(
            maxDepth=[depth, depth + 1, depth + 2], stepSize=[step_size, step_size / 2]
        )
        param_grid |= dict(subsamplingRate=[1.0, 0.75])
    return grid("boosted", estimator, **{**param_grid, **(choices or {})})


def production_classifiers(
    tune: bool, choices: Parameters | None = None
) -> list[Candidate]:
    """Return one full-size boosted classifier, or twelve when tuning; ``choices`` overrides parameters."""
    estimator = boosted_classifier().learner.setParams(**PRODUCTION_CLASSIFIER)
    return _boosting_grid(estimator, tune, choices)


def production_regressors(
    tune: bool, choices: Parameters | None = None
) -> list[Candidate]:
    """Return full-size boosted regressors for spend; tuning also tries gamma and Tweedie losses."""
    estimator = boosted_regressor().learner.setParams(**PRODUCTION_REGRESSOR)
    return _boosting_grid(estimator, tune, choices) + (
        _log_linear_candidates() if tune else []
    )
