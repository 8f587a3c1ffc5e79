"""Batched fitting and scoring of spend models across scopes, candidates and held-out folds.

A scope is the subset of rows that one model covers: an offer's completions, or the baseline.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import arrow_udf, broadcast, expr

from promolens.functions.expressions import (
    indicator,
    json_literal,
    aliased_columns,
    string_literal,
)
from promolens.functions.frames import literal_table, run_concurrently, union_all
from promolens.models.boosting import (
    BoostedPredictor,
    TrainingSet,
    fit_boosted,
    supports_batched_fit,
)
from promolens.models.candidates import Candidate
from promolens.models.estimators import (
    Predictor,
    SparkPredictor,
    repartition_for_training,
)
from promolens.models.linear import LinearLearner, LinearPredictor
from promolens.models.newton import RowBlocks
from promolens.models.splits import FOLDS, training_folds
from promolens.models.store import OFFER_SPEND
from promolens.operators.attribution import RECEIPT_KEY
from promolens.operators.features import FEATURES
from promolens.operators.profiles import PROFILE_ATTRIBUTES
from promolens.sources.scratch import materialize

logger = logging.getLogger(__name__)

BASELINE_LABEL = "baseline"

_POSITIVE_LOSSES = ("gamma", "tweedie")
_SCORED_SCHEMA = "split STRING, fold INT, amount DOUBLE, fit INT, predicted DOUBLE"


@dataclass(frozen=True)
class Scope:
    """A scope with summary statistics (``cells``) for the three folds and the test split."""

    role: str
    name: str
    cells: tuple[Row, ...]

    @property
    def label(self) -> str:
        """The scope's display name in reports."""
        return self.name if self.role == OFFER_SPEND else BASELINE_LABEL

    @property
    def inputs(self) -> tuple[str, ...]:
        """The scope's feature columns; the baseline excludes customer history features."""
        return tuple(FEATURES if self.role == OFFER_SPEND else PROFILE_ATTRIBUTES)

    @property
    def condition(self) -> str:
        """SQL filter for the scope's rows; prunes to one :func:`materialize_by_scope` partition."""
        role = f"'{self.role}'"
        name = string_literal(self.name)
        return f"scope_hash = xxhash64({role}, {name}) AND role = {role} AND scope = {name}"

    @property
    def size(self) -> int:
        """The scope's total row count."""
        return sum(stats.size for stats in self.cells)

    def training_cells(self, held_out: int | None = None) -> list[Row]:
        """Return the summary statistics of the non-empty training folds."""
        return [stats for stats in self.cells if stats.fold in training_folds(held_out)]

    def mean_predictor(self, held_out: int | None = None) -> LinearPredictor:
        """Return a predictor of the mean training amount, or the overall mean if there is none."""
        fold_stats = self.training_cells(held_out) or self.cells
        return LinearPredictor(
            sum(stats.total for stats in fold_stats)
            / sum(stats.size for stats in fold_stats)
        )


@dataclass(frozen=True)
class FitSpec:
    """A candidate to fit on a scope's training rows, with an optional held-out fold."""

    scope: Scope
    candidate: Candidate
    held_out: int | None = None

    @property
    def condition(self) -> str:
        """SQL filter for this fit's training rows within the scope."""
        return f"fold IN {training_folds(self.held_out)} AND {_valid_amount_condition(self.candidate.loss)}"

    @property
    def has_rows(self) -> bool:
        """Whether any training rows are valid for the candidate's loss."""
        fold_stats = self.scope.training_cells(self.held_out)
        return any(
            stats.positives or self.candidate.loss not in _POSITIVE_LOSSES
            for stats in fold_stats
        )


def materialize_by_scope(rows: DataFrame) -> DataFrame:
    """Materialize labelled rows partitioned by scope, hashed because IDs may be arbitrary text."""
    return materialize(
        rows.selectExpr("*", "xxhash64(role, scope) AS scope_hash"), ["scope_hash"]
    )


class ScopeVectors:
    """Context manager that lazily caches each scope's training rows and unpersists them on exit."""

    def __init__(self, rows: DataFrame, tasks_per_fit: int | None = None):
        self.rows = rows
        self.tasks_per_fit = tasks_per_fit
        self._cached: dict[Scope, DataFrame] = {}
        self._blocks: list[tuple[Sequence[Scope], RowBlocks]] = []

    def __enter__(self) -> "ScopeVectors":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for cached_df in self._cached.values():
            cached_df.unpersist()
        for _, blocks in self._blocks:
            blocks.unpersist()

    def of(self, scope: Scope) -> DataFrame:
        """Return the scope's features and ``label`` in a deterministic row order."""
        if scope not in self._cached:
            scope_df = self.rows.filter(scope.condition)
            ordered_df = repartition_for_training(
                scope_df, RECEIPT_KEY, scope.size, self.tasks_per_fit
            )
            columns = ["fold", "amount", *scope.inputs, "amount AS label"]
            self._cached[scope] = ordered_df.selectExpr(*columns).persist()
        return self._cached[scope]

    def blocks(self, scopes: Sequence[Scope]) -> tuple[Sequence[Scope], RowBlocks]:
        """Return a superset of ``scopes`` and its training blocks, keyed by scope, fold and sign."""
        for cached_scopes, blocks in self._blocks:
            if set(scopes) <= set(cached_scopes):
                return cached_scopes, blocks
        model_id_sql = (
            f"2 * ({FOLDS} * scope_number + fold) + {indicator('amount > 0')}"
        )
        indexed_df = _with_scope_number(
            self.rows.filter(f"fold IN {training_folds(None)}"), scopes
        )
        train_df = indexed_df.selectExpr(
            *FEATURES, "amount AS y", f"{model_id_sql} AS model"
        )
        self._blocks.append((scopes, RowBlocks(train_df, FEATURES)))
        return self._blocks[-1]


def summarise_scopes(rows: DataFrame) -> list[Scope]:
    """Collect per-fold statistics for each scope; there is at most one scope per catalogue offer."""
    summary_df = rows.groupBy("role", "scope", "fold").agg(
        *aliased_columns(
            size="count(*)",
            positives="count_if(amount > 0)",
            total="sum(amount)",
            low="min(amount)",
            high="max(amount)",
        )
    )
    stats_by_scope = defaultdict(list)
    for stats in sorted(summary_df.collect(), key=str):
        stats_by_scope[stats.role, stats.scope].append(stats)
    return [
        Scope(role, name, tuple(fold_stats))
        for (role, name), fold_stats in stats_by_scope.items()
    ]


def fit_all(cache: ScopeVectors, fits: Sequence[FitSpec]) -> dict[FitSpec, Predictor]:
    """Fit every spec, falling back to a mean predictor for those without training rows.

    All linear fits share one cached copy of the rows. Those whose learners differ only in penalty
    share their passes over it, and all boosted trees share theirs. Other Spark ML estimators are
    fitted concurrently, each distributed over a cached copy of its scope. A fit that does not
    converge is logged and omitted from the result.
    """
    fitted = {}
    linear_fits = defaultdict(list)
    boosted_fits = []
    estimator_fits = []
    for fit in fits:
        if not fit.has_rows:
            fitted[fit] = fit.scope.mean_predictor(fit.held_out)
        elif isinstance(fit.candidate.learner, LinearLearner):
            linear_fits[replace(fit.candidate.learner, penalty=0.0)].append(fit)
        elif supports_batched_fit(fit.candidate.learner):
            boosted_fits.append(fit)
        else:
            estimator_fits.append(fit)

    scopes = list(
        dict.fromkeys(fit.scope for batch in linear_fits.values() for fit in batch)
    )
    actions = [
        partial(_fit_linear, *cache.blocks(scopes), *group)
        for group in linear_fits.items()
    ]
    scope_dfs = {fit.scope: cache.of(fit.scope) for fit in boosted_fits}
    actions.append(partial(_fit_boosted, scope_dfs, boosted_fits, cache.tasks_per_fit))
    actions += [
        partial(_fit_estimator, cache.of(fit.scope), fit) for fit in estimator_fits
    ]
    for result in run_concurrently(cache.rows.sparkSession, actions):
        fitted.update(result)
    for fit in [fit for fit, predictor in fitted.items() if predictor is None]:
        logger.warning(
            "%s did not converge for %s", fit.candidate.name, fit.scope.label
        )
        del fitted[fit]
    return fitted


def score_fits(rows: DataFrame, fitted: Mapping[FitSpec, Predictor]) -> DataFrame:
    """Return each scope's rows once per fit of that scope, with the ``predicted`` amount.

    ``fit`` is the fit's index in ``fitted``, and ``held_out`` its held-out fold. Grouping by that
    index is much cheaper than grouping by names, which :func:`add_fit_metadata` adds afterwards.
    """
    spark_predictors = defaultdict(dict)
    batched_predictors = defaultdict(dict)
    for fit_index, (fit, predictor) in enumerate(fitted.items()):
        by_scope = (
            spark_predictors
            if isinstance(predictor, SparkPredictor)
            else batched_predictors
        )
        by_scope[fit.scope][fit_index] = predictor
    plan_builders = [
        partial(_score_scope, rows, scope, predictors)
        for scope, predictors in spark_predictors.items()
    ]
    if batched_predictors:
        plan_builders.append(partial(_score_batched, rows, batched_predictors))
    empty_df = literal_table(rows.sparkSession, [], _SCORED_SCHEMA)
    scored_df = union_all(
        [empty_df, *run_concurrently(rows.sparkSession, plan_builders)]
    )
    folds_sql = json_literal([fit.held_out for fit in fitted], "ARRAY<INT>")
    return scored_df.selectExpr("*", f"{folds_sql}[fit] AS held_out")


def add_fit_metadata(report_df: DataFrame, fits: Iterable[FitSpec]) -> DataFrame:
    """Replace the ``fit`` index from :func:`score_fits` with scope, setting, loss and scope size."""
    metadata_sql = json_literal(
        [
            {
                "scope": fit.scope.label,
                "setting": fit.candidate.name,
                "loss": fit.candidate.loss,
                "n_rows": fit.scope.size,
            }
            for fit in fits
        ],
        "ARRAY<STRUCT<scope: STRING, setting: STRING, loss: STRING, n_rows: BIGINT>>",
    )
    return report_df.selectExpr(f"inline(array({metadata_sql}[fit]))", "* EXCEPT (fit)")


def predict_spend(
    predictors: Mapping[str, Predictor], inputs: Sequence[str], rows: DataFrame
) -> DataFrame:
    """Add one prediction column per named predictor; all must use the same ``inputs``.

    Linear and boosted predictors are batched into shared projections to keep the plan shallow.
    """
    if any(isinstance(predictor, SparkPredictor) for predictor in predictors.values()):
        rows = _vectorize(rows, inputs)
    linear_exprs, boosted_cols = [], {}
    for output_col, predictor in predictors.items():
        if isinstance(predictor, LinearPredictor):
            linear_exprs.append(f"{predictor.expression} AS {output_col}")
        elif isinstance(predictor, BoostedPredictor):
            boosted_cols[output_col] = predictor.column
        else:
            rows = predictor.predict(rows, output_col)
    return (
        rows.withColumns(boosted_cols).selectExpr("*", *linear_exprs).drop("features")
    )


def _with_scope_number(rows: DataFrame, scopes: Sequence[Scope]) -> DataFrame:
    """Filter rows to ``scopes`` and add each scope's index as ``scope_number``."""
    records = [
        {"role": scope.role, "scope": scope.name, "scope_number": index}
        for index, scope in enumerate(scopes)
    ]
    lookup_df = literal_table(
        rows.sparkSession, records, "role STRING, scope STRING, scope_number INT"
    )
    return rows.join(broadcast(lookup_df), ["role", "scope"])


def _build_prediction_array(
    predictors_by_scope: Iterable[Iterable[Predictor]],
) -> Column:
    """Build an array column of the linear and boosted predictions for the row's ``scope_number``.

    Uses an Arrow UDF, as SQL for a large grid takes longer to compile in every task than to run.
    """
    predict_fns = [
        [predictor.function for predictor in predictors]
        for predictors in predictors_by_scope
    ]
    counts = np.array([len(scope_fns) for scope_fns in predict_fns])

    def predict_batch(*arrays: pa.Array) -> pa.Array:
        scope_numbers, *inputs = (array.to_numpy() for array in arrays)
        offsets = np.r_[0, counts[scope_numbers].cumsum()]
        predictions = np.empty(offsets[-1])
        for scope_number in np.unique(scope_numbers):
            row_indices = np.flatnonzero(scope_numbers == scope_number)
            columns = {
                name: values[row_indices] for name, values in zip(FEATURES, inputs)
            }
            for index, predict_fn in enumerate(predict_fns[scope_number]):
                predictions[offsets[row_indices] + index] = predict_fn(columns)
        return pa.ListArray.from_arrays(offsets, predictions)

    feature_cols = [expr(f"double({name})") for name in FEATURES]
    return arrow_udf(predict_batch, "array<double>")("scope_number", *feature_cols)


def _score_batched(
    rows: DataFrame, fitted: Mapping[Scope, Mapping[int, Predictor]]
) -> DataFrame:
    predictions = _build_prediction_array(
        predictors.values() for predictors in fitted.values()
    )
    fit_indices_sql = json_literal(
        [list(predictors) for predictors in fitted.values()], "ARRAY<ARRAY<INT>>"
    )
    scored_df = _with_scope_number(rows, list(fitted)).withColumn(
        "amounts", predictions
    )
    return _explode_by_fit(scored_df, f"{fit_indices_sql}[scope_number]", "amounts")


def _score_scope(
    rows: DataFrame, scope: Scope, fitted: Mapping[int, Predictor]
) -> DataFrame:
    predictors_by_col = {
        f"fit_{fit_index}": predictor for fit_index, predictor in fitted.items()
    }
    scored_df = predict_spend(
        predictors_by_col, scope.inputs, rows.filter(scope.condition)
    )
    fit_indices_sql = json_literal(list(fitted), "ARRAY<INT>")
    return _explode_by_fit(
        scored_df, fit_indices_sql, f"array({', '.join(predictors_by_col)})"
    )


def _explode_by_fit(rows: DataFrame, fits: str, predictions_sql: str) -> DataFrame:
    return rows.selectExpr(
        "*", f"posexplode_outer({predictions_sql}) AS (place, predicted)"
    ).selectExpr("split", "fold", "amount", f"{fits}[place] AS fit", "predicted")


def _valid_amount_condition(loss: str) -> str:
    return "amount > 0" if loss in _POSITIVE_LOSSES else "true"


def _vectorize(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(inputs), outputCol="features").transform(rows)


def _fit_estimator(rows: DataFrame, fit: FitSpec) -> dict[FitSpec, Predictor]:
    train_df = _vectorize(rows.filter(fit.condition), fit.scope.inputs)
    return {fit: SparkPredictor.fit(fit.candidate.learner, train_df)}


def _fit_boosted(
    ordered: Mapping[Scope, DataFrame], fits: Sequence[FitSpec], tasks: int | None
) -> dict[FitSpec, Predictor]:
    training_sets = {}
    for fit in fits:
        if (key := (fit.scope, fit.held_out)) not in training_sets:
            row_count = sum(
                stats.size for stats in fit.scope.training_cells(fit.held_out)
            )
            training_sets[key] = TrainingSet(
                ordered[fit.scope].filter(fit.condition), row_count, fit.scope.inputs
            )
    batch = [
        (fit.candidate.learner, training_sets[fit.scope, fit.held_out]) for fit in fits
    ]
    return dict(zip(fits, fit_boosted(batch, tasks), strict=True))


def _fit_linear(
    scopes: Sequence[Scope],
    blocks: RowBlocks,
    learner: LinearLearner,
    fits: Sequence[FitSpec],
) -> dict[FitSpec, Predictor]:
    """Fit each spec on its folds' :meth:`ScopeVectors.blocks` that are valid for its loss."""
    scope_numbers = {scope: index for index, scope in enumerate(scopes)}
    signs = (1,) if learner.loss in _POSITIVE_LOSSES else (0, 1)

    def get_model_ids(fit: FitSpec) -> tuple[int, ...]:
        fold_ids = (
            FOLDS * scope_numbers[fit.scope] + fold
            for fold in training_folds(fit.held_out)
        )
        return tuple(2 * fold_id + sign for fold_id in fold_ids for sign in signs)

    batch = [(get_model_ids(fit), fit.candidate.learner.penalty) for fit in fits]
    return dict(zip(fits, learner.fit_blocks(blocks, batch), strict=True))
