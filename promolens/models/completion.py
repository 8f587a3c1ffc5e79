"""Compare, tune and train classifiers that predict whether a customer completes an offer."""

from collections import Counter
from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame

from promolens.functions.expressions import indicator, string_literal
from promolens.functions.frames import literal_table, run_concurrently
from promolens.models.boosting import (
    BoostedPredictor,
    TrainingSet,
    fit_boosted,
    supports_batched_fit,
)
from promolens.models.candidates import (
    Candidate,
    boosted_classifier,
    index_by_name,
    default_classifier_grid,
    default_classifiers,
    mark_best,
)
from promolens.models.design import CompletionDesign
from promolens.models.estimators import (
    Predictor,
    SparkPredictor,
    repartition_for_training,
)
from promolens.models.linear import LinearPredictor
from promolens.models.logistic import LogisticLearner
from promolens.models.metrics import (
    DECISION_THRESHOLD,
    classification_metrics,
    pivot_metrics,
)
from promolens.models.splits import (
    FOLDS,
    fold_literal,
    holdout_split,
    training_folds,
    label_validation_split,
)
from promolens.models.store import ALL_OFFERS, COMPLETION, Model
from promolens.operators.attribution import RECEIPT_KEY
from promolens.operators.features import FEATURES, fill_zero_exprs
from promolens.settings import SEED
from promolens.sources.scratch import materialize

_TUNING_METRICS = ("f1", "precision", "recall", "auc_score")
_ZERO_DEFAULT_METRICS = ["tp", "fp", "fn", "tn", "precision", "recall", "f1"]


def labelled_receipts(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Return each receipt's key, label and twelve features, with its ``split`` and ``fold``."""
    receipts = features.selectExpr(*RECEIPT_KEY, "success", *fill_zero_exprs(FEATURES))
    return holdout_split(receipts, RECEIPT_KEY, seed=seed)


def predict_completion(
    model: Model | None, df: DataFrame, output_col: str
) -> DataFrame:
    """Add the completion probability to rows that have an ``offer_id`` and the twelve features."""
    if model is None:
        return df.selectExpr("*", f"double(NULL) AS {output_col}")
    if not isinstance(model.predictor, SparkPredictor):
        return model.predictor.predict(df, output_col)
    vectorized_df = CompletionDesign.from_terms(model.inputs).vectorize(df)
    return model.predictor.predict(vectorized_df, output_col).drop("features")


def completion_predictions(model: Model | None, receipts: DataFrame) -> DataFrame:
    """Return the model's prediction for every row of :func:`labelled_receipts`."""
    return _to_predictions(predict_completion(model, receipts, "probability"))


def _to_predictions(scored_df: DataFrame) -> DataFrame:
    return scored_df.selectExpr(
        *RECEIPT_KEY,
        "success",
        "split",
        "probability",
        f"{indicator(f'probability > {DECISION_THRESHOLD}')} AS predicted",
    )


def logistic_coefficients(features: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Return logistic coefficients fitted on all receipts; empty if there is only one class."""
    receipts = labelled_receipts(features)
    records = []
    if receipts.selectExpr("min(success) < max(success)").first()[0]:
        design = CompletionDesign.of(receipts)
        predictor = LogisticLearner(penalty).fit(receipts, design, "success")
        terms = ("intercept", *design.terms)
        records = [
            {"term": t, "coefficient": c} for t, c in zip(terms, predictor.coefficients)
        ]
    return literal_table(
        features.sparkSession, records, "term STRING, coefficient DOUBLE"
    )


class CompletionTrainer:
    """Trains classifiers on one train/test split. Use it as a context manager to cache the data.

    ``features`` is scanned several times, so it should be materialized. Each fit runs in
    ``tasks_per_fit`` tasks; the default is derived from the row count.
    """

    def __init__(
        self, features: DataFrame, seed: int = SEED, tasks_per_fit: int | None = None
    ):
        self.rows = labelled_receipts(features, seed)
        self.design = CompletionDesign.of(self.rows)
        self._tasks_per_fit = tasks_per_fit
        label_counts = self.rows.groupBy("fold", "success").count().collect()
        self._counts = Counter(
            {(fold, label): count for fold, label, count in label_counts}
        )
        sorted_df = repartition_for_training(
            self.rows, RECEIPT_KEY, self._counts.total(), tasks_per_fit
        )
        self._ordered = self.design.number_offers(sorted_df).selectExpr(
            "fold", "success AS label", "_offer", *FEATURES
        )

    def __enter__(self) -> "CompletionTrainer":
        self._ordered.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._ordered.unpersist()

    def fit(self, candidate: Candidate | None = None) -> Model | None:
        """Fit a model on the full training set, or return ``None`` if there are no receipts."""
        if not self.design.offers:
            return None
        candidate = candidate or boosted_classifier()
        (predictor,) = self._fit_all([(candidate, None)])
        return Model(
            COMPLETION, ALL_OFFERS, self.design.terms, candidate.name, predictor
        )

    def predictions(self, model: Model | None) -> DataFrame:
        """Score every receipt with a model fitted by this trainer."""
        return completion_predictions(model, self.rows)

    def compare(self, candidates: Sequence[Candidate] | None = None) -> DataFrame:
        """Return each candidate's metrics on the training and test sets."""
        candidates_by_name = index_by_name(candidates or default_classifiers())
        scores = self._fit_and_score([(c, None) for c in candidates_by_name.values()])
        metrics = _metrics_by_group(
            scores, setting=list(candidates_by_name), split=["train", "test"]
        )
        n_successes = sum(
            count for (_, label), count in self._counts.items() if label == 1
        )
        return materialize(
            metrics.selectExpr(
                "setting AS model",
                "split",
                f"{self._counts.total()}L AS n_rows",
                f"{n_successes}L AS n_successes",
                "* EXCEPT (setting, split)",
            )
        )

    def tune(
        self, candidates: Sequence[Candidate] | None = None
    ) -> tuple[DataFrame, Model | None]:
        """Cross-validate candidates on the training set, and refit the one with the best F1."""
        candidates_by_name = index_by_name(candidates or default_classifier_grid())
        scores = self._fit_and_score(
            list(product(candidates_by_name.values(), range(FOLDS)))
        )
        metrics = _metrics_by_group(
            label_validation_split(scores),
            setting=list(candidates_by_name),
            fold=range(FOLDS),
            side=["valid", "train"],
        )
        fold_metrics = pivot_metrics(
            metrics,
            ["setting", "fold"],
            "side",
            n_valid=("valid", "tp + fp + fn + tn"),
            valid_successes=("valid", "tp + fn"),
            **{
                f"{split}_{m}": (split, m)
                for split in ("valid", "train")
                for m in _TUNING_METRICS
            },
        )
        results = materialize(mark_best(fold_metrics, "-valid_f1"))
        return results, self.fit(
            candidates_by_name[results.filter("is_best").first().setting]
        )

    def _labels(self, validation_fold: int | None) -> set[int]:
        return {
            label
            for fold, label in self._counts
            if fold in training_folds(validation_fold)
        }

    def _training_set(self, validation_fold: int | None) -> TrainingSet:
        folds = training_folds(validation_fold)
        n_rows = sum(
            count for (fold, _), count in self._counts.items() if fold in folds
        )
        train_df = self._ordered.filter(f"fold IN {folds}")
        return TrainingSet(train_df, n_rows, tuple(FEATURES), self.design.offers)

    def _fit_alone(
        self, candidate: Candidate, validation_fold: int | None
    ) -> Predictor:
        if len(labels := self._labels(validation_fold)) < 2:
            return LinearPredictor(float(max(labels, default=0)))
        fold_filter = f"fold IN {training_folds(validation_fold)}"
        if isinstance(candidate.learner, LogisticLearner):
            return candidate.learner.fit(
                self.rows.filter(fold_filter), self.design, "success"
            )
        vectorized_df = self.design.vectorize(self._ordered.filter(fold_filter))
        return SparkPredictor.fit(candidate.learner, vectorized_df)

    def _fit_all(
        self, fit_specs: Sequence[tuple[Candidate, int | None]]
    ) -> list[Predictor]:
        """Fit each candidate, excluding its validation fold if it has one.

        Boosted trees are fitted in one batch so that they share passes over the data.
        """
        batched_specs = [
            (candidate, fold)
            for candidate, fold in fit_specs
            if supports_batched_fit(candidate.learner) and len(self._labels(fold)) > 1
        ]
        unbatched_specs = [spec for spec in fit_specs if spec not in batched_specs]
        train_sets = {
            fold: self._training_set(fold)
            for fold in {fold for _, fold in batched_specs}
        }
        batch = [
            (candidate.learner, train_sets[fold]) for candidate, fold in batched_specs
        ]
        actions = [partial(fit_boosted, batch, self._tasks_per_fit)]
        actions += [partial(self._fit_alone, *spec) for spec in unbatched_specs]
        batched_fits, *unbatched_fits = run_concurrently(
            self.rows.sparkSession, actions
        )
        predictors = dict(
            zip([*batched_specs, *unbatched_specs], [*batched_fits, *unbatched_fits])
        )
        return [predictors[spec] for spec in fit_specs]

    def _fit_and_score(
        self, fit_specs: Sequence[tuple[Candidate, int | None]]
    ) -> DataFrame:
        """Return one ``score`` per row and fit; ``setting`` and ``held_out`` identify the fit."""
        predictors = self._fit_all(fit_specs)
        scored_df = self.rows
        boosted_cols = {}
        stack_args = []
        if any(isinstance(predictor, SparkPredictor) for predictor in predictors):
            scored_df = self.design.vectorize(scored_df)
        for index, ((candidate, validation_fold), predictor) in enumerate(
            zip(fit_specs, predictors)
        ):
            if isinstance(predictor, BoostedPredictor):
                boosted_cols[f"score_{index}"] = predictor.column
            else:
                scored_df = predictor.predict(scored_df, f"score_{index}")
            fold_sql = fold_literal(validation_fold)
            stack_args.append(
                f"{string_literal(candidate.name)}, {fold_sql}, score_{index}"
            )
        scored_df = scored_df.withColumns(boosted_cols)
        stack_sql = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (setting, held_out, score)"
        return scored_df.selectExpr("split", "fold", "success", stack_sql)


def _metrics_by_group(scores: DataFrame, **group_values: Sequence) -> DataFrame:
    """Compute metrics for every combination of ``group_values``, including empty groups."""
    keys = list(group_values)
    groups = [
        dict(zip(keys, combination)) for combination in product(*group_values.values())
    ]
    return (
        literal_table(scores.sparkSession, groups, scores.select(*keys).schema.toDDL())
        .join(classification_metrics(scores, keys, "success", "score"), keys, "left")
        .fillna(0, _ZERO_DEFAULT_METRICS)
    )
