"""Compare, tune and fit the spend models: one per offer, plus a no-offer baseline."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame

from promolens.functions.expressions import double_literal
from promolens.functions.frames import union_all
from promolens.models.candidates import (
    Candidate,
    boosted_regressor,
    index_by_name,
    default_regressor_grid,
    default_regressors,
    mark_best,
)
from promolens.models.estimators import Predictor
from promolens.models.metrics import regression_metrics, pivot_metrics
from promolens.models.spend_fits import (
    FitSpec,
    Scope,
    ScopeVectors,
    summarise_scopes,
    fit_all,
    add_fit_metadata,
    predict_spend,
    score_fits,
    materialize_by_scope,
)
from promolens.models.splits import FOLDS, holdout_split, label_validation_split
from promolens.models.store import ALL_OFFERS, BASELINE_SPEND, OFFER_SPEND, Model
from promolens.operators.attribution import RECEIPT_KEY
from promolens.operators.features import FEATURES, HISTORY_FEATURES
from promolens.operators.profiles import PROFILE_ATTRIBUTES
from promolens.settings import SEED
from promolens.sources.scratch import materialize

MIN_ROWS_FOR_MODEL = 50
MEAN_SETTING = "mean"


def label_offer_spend(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add the scope and split columns that :class:`SpendTrainer` expects to offer spend rows."""
    scoped_df = df.selectExpr(
        f"'{OFFER_SPEND}' AS role",
        "offer_id AS scope",
        *RECEIPT_KEY,
        "amount",
        *FEATURES,
    )
    return holdout_split(scoped_df, RECEIPT_KEY, seed=seed)


def label_baseline_spend(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Convert baseline spend rows to the schema of :func:`label_offer_spend`.

    History features are set to a constant, so no model can use them.
    """
    scoped_df = df.selectExpr(
        f"'{BASELINE_SPEND}' AS role",
        f"'{ALL_OFFERS}' AS scope",
        "person",
        "string(NULL) AS offer_id",
        "bigint(NULL) AS time_rec",
        "amount",
        *PROFILE_ATTRIBUTES,
        *[f"0 AS {name}" for name in HISTORY_FEATURES],
    )
    return holdout_split(scoped_df, ["person"], seed=seed)


class SpendTrainer:
    """Fits spend models to every scope of one or more labelled DataFrames.

    Scopes with fewer than :data:`MIN_ROWS_FOR_MODEL` rows are excluded from comparison and tuning.
    They fall back to the mean training amount, as do scopes without a positive training amount.
    A candidate that does not converge in a scope is dropped for that scope, with a warning. Each
    fit runs on ``tasks_per_fit`` tasks, which by default scales with the row count.
    """

    def __init__(self, *labelled_dfs: DataFrame, tasks_per_fit: int | None = None):
        self.rows = materialize_by_scope(union_all(labelled_dfs))
        self._tasks_per_fit = tasks_per_fit
        self._scopes = summarise_scopes(self.rows)
        self._large_scopes = [
            scope for scope in self._scopes if scope.size >= MIN_ROWS_FOR_MODEL
        ]

    def fit(self, candidate: Candidate | None = None) -> list[Model]:
        """Fit one model per scope on all of that scope's training rows."""
        candidate_by_scope = dict.fromkeys(
            self._large_scopes, candidate or boosted_regressor()
        )
        with ScopeVectors(self.rows, self._tasks_per_fit) as cache:
            return self._models(cache, candidate_by_scope)

    def compare(self, candidates: Sequence[Candidate] | None = None) -> DataFrame:
        """Return each candidate's training and test metrics per scope."""
        candidates_by_name = index_by_name(candidates or default_regressors())
        with ScopeVectors(self.rows, self._tasks_per_fit) as cache:
            fitted = self._fit_candidates(cache, candidates_by_name.values(), [None])
        scored_df = score_fits(self.rows, fitted)
        metrics_df = pivot_metrics(
            regression_metrics(scored_df, ["fit", "split"], "amount", "predicted"),
            ["fit"],
            "split",
            n_train=("train", "n"),
            n_test=("test", "n"),
            **{
                f"{split}_{metric}": (split, metric)
                for metric in ("mse", "r2")
                for split in ("train", "test")
            },
        )
        report_df = add_fit_metadata(metrics_df, fitted).drop("loss")
        return report_df.fillna(0, ["n_train", "n_test"]).withColumnRenamed(
            "setting", "model"
        )

    def tune(
        self, candidates: Sequence[Candidate] | None = None
    ) -> tuple[DataFrame, list[Model]]:
        """Cross-validate candidates per scope, and refit the one with the lowest validation MSE."""
        candidates_by_name = index_by_name(candidates or default_regressor_grid())
        with ScopeVectors(self.rows, self._tasks_per_fit) as cache:
            fitted = self._fit_candidates(
                cache, candidates_by_name.values(), range(FOLDS)
            )
            fold_metrics_df = _compute_fold_errors(self.rows, fitted)
            results_df = materialize(mark_best(fold_metrics_df, "valid_mse", ["scope"]))
            best = {
                row.scope: candidates_by_name[row.setting]
                for row in results_df.filter("is_best").collect()
            }
            candidate_by_scope = {
                scope: best[scope.label]
                for scope in self._large_scopes
                if scope.label in best
            }
            return results_df, self._models(cache, candidate_by_scope)

    def predictions(self, models: Iterable[Model], clip: bool = False) -> DataFrame:
        """Return all rows with the ``predicted`` amount from their scope's model.

        ``clip`` limits predictions to the range of the scope's training amounts. If a scope's
        training split is empty, all of its rows are treated as training rows.
        """
        predictors = {(model.role, model.scope): model.predictor for model in models}
        columns = ["role", "scope", *RECEIPT_KEY, "amount"]
        prediction_dfs = [
            self.rows.filter("false").selectExpr(*columns, "split", "0D AS predicted")
        ]
        for scope in self._scopes:
            if (predictor := predictors.get((scope.role, scope.name))) is None:
                raise ValueError(f"There is no spend model for {scope.label}.")
            scored_df = predict_spend(
                {"raw": predictor}, scope.inputs, self.rows.filter(scope.condition)
            )
            split_sql = "split" if scope.training_cells() else "'train' AS split"
            prediction_sql = _clip_prediction_sql("raw", scope) if clip else "raw"
            prediction_dfs.append(
                scored_df.selectExpr(
                    *columns, split_sql, f"{prediction_sql} AS predicted"
                )
            )
        return union_all(prediction_dfs)

    def _fit_candidates(
        self,
        cache: ScopeVectors,
        candidates: Iterable[Candidate],
        held_out_folds: Iterable[int | None],
    ) -> dict[FitSpec, Predictor]:
        fits = [
            FitSpec(scope, candidate, fold)
            for fold, candidate, scope in product(
                held_out_folds, candidates, self._large_scopes
            )
        ]
        fitted = fit_all(cache, fits)
        failed = {(fit.scope, fit.candidate) for fit in fits if fit not in fitted}
        return {
            fit: fitted[fit]
            for fit in fitted
            if (fit.scope, fit.candidate) not in failed
        }

    def _models(
        self, cache: ScopeVectors, candidate_by_scope: Mapping[Scope, Candidate]
    ) -> list[Model]:
        fits = [
            FitSpec(scope, candidate)
            for scope, candidate in candidate_by_scope.items()
            if any(stats.positives for stats in scope.training_cells())
        ]
        results = {
            scope: (MEAN_SETTING, scope.mean_predictor()) for scope in self._scopes
        }
        for fit, predictor in fit_all(cache, fits).items():
            results[fit.scope] = fit.candidate.name, predictor
        return [
            Model(scope.role, scope.name, scope.inputs, *results[scope])
            for scope in self._scopes
        ]


def _compute_fold_errors(
    df: DataFrame, fitted: Mapping[FitSpec, Predictor]
) -> DataFrame:
    scored_df = label_validation_split(score_fits(df, fitted))
    group_cols = ["fit", "fold"]
    metrics_df = pivot_metrics(
        regression_metrics(scored_df, [*group_cols, "side"], "amount", "predicted"),
        group_cols,
        "side",
        n_valid=("valid", "n"),
        **{
            f"{split}_{metric}": (split, metric)
            for split in ("valid", "train")
            for metric in ("mse", "r2")
        },
    ).fillna(0, ["n_valid"])
    metadata_cols = ["scope", "setting", "fold", "loss", "n_rows"]
    return add_fit_metadata(metrics_df, fitted).select(
        *metadata_cols, *metrics_df.drop(*group_cols).columns
    )


def _clip_prediction_sql(prediction: str, scope: Scope) -> str:
    fold_stats = scope.training_cells() or scope.cells
    low = min(stats.low for stats in fold_stats)
    high = max(stats.high for stats in fold_stats)
    return (
        f"least(greatest({prediction}, {double_literal(low)}), {double_literal(high)})"
    )
