"""Least-squares, ridge, gamma and Tweedie models of spend."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from promolens.functions.expressions import double_literal
from promolens.models.newton import Derivatives, GroupedRows, RowBlocks, minimise

_SCORE_MARGIN = 0.05


def _term(name: str, log_inputs: bool) -> str:
    return f"(signum({name}) * log1p(abs({name})))" if log_inputs else name


@dataclass(frozen=True)
class LinearPredictor:
    """A fitted linear model: an intercept plus weighted inputs, or a constant if there are none.

    If ``log_range`` is set, the model uses a log link. The linear score is then clipped to that
    range, which was observed in training, so that outliers cannot cause an overflow.
    """

    intercept: float
    inputs: Sequence[str] = ()
    weights: Sequence[float] = ()
    log_range: Sequence[float] | None = None
    log_inputs: bool = False

    @property
    def expression(self) -> str:
        """The prediction as a SQL expression."""
        terms = [
            f"{double_literal(weight)} * {_term(name, self.log_inputs)}"
            for name, weight in zip(self.inputs, self.weights)
        ]
        sql = " + ".join([double_literal(self.intercept), *terms])
        if self.log_range is not None:
            low, high = map(double_literal, self.log_range)
            sql = f"exp(least(greatest({sql}, {low}), {high}))"
        return sql

    @property
    def function(self) -> Callable[[Mapping[str, np.ndarray]], np.ndarray | float]:
        """A function that predicts from named arrays and runs on executors without this package."""
        intercept = self.intercept
        log_range = self.log_range
        log_inputs = self.log_inputs
        weights = list(zip(self.inputs, self.weights))

        def predict(columns: Mapping[str, np.ndarray]) -> np.ndarray | float:
            score = intercept
            for name, weight in weights:
                x = columns[name]
                score = score + weight * (
                    np.sign(x) * np.log1p(np.abs(x)) if log_inputs else x
                )
            return score if log_range is None else np.exp(np.clip(score, *log_range))

        return predict

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``."""
        return df.selectExpr("*", f"{self.expression} AS {output_col}")


@dataclass(frozen=True)
class LinearLearner:
    """Fits generalised linear models of spend.

    ``loss`` is 'squared', 'gamma' or 'tweedie' (power 1.5); the last two use a log link and require
    positive amounts. ``penalty`` is the L2 (ridge) penalty on the weights of the unscaled inputs.
    ``log_inputs`` applies a signed log transform to each input to reduce the influence of long
    tails.
    """

    loss: str = "squared"
    penalty: float = 0.0
    log_inputs: bool = False

    @property
    def log_link(self) -> bool:
        """Whether the model uses a log link, and therefore requires positive amounts."""
        return self.loss != "squared"

    def fit_all(
        self,
        df: DataFrame,
        input_cols: Sequence[str],
        fit_specs: Sequence[tuple[int, float]] = (),
    ) -> list[LinearPredictor | None]:
        """Fit one model of ``y`` per ``model`` id, sharing a few passes over the data.

        If ``fit_specs`` is given, fit each (model id, penalty) pair instead, so that a search over
        penalties needs no extra scans. Fits that do not converge are returned as ``None``.
        """
        with RowBlocks(df, input_cols) as blocks:
            return self.fit_blocks(
                blocks, [((model_id,), penalty) for model_id, penalty in fit_specs]
            )

    def fit_blocks(
        self, blocks: RowBlocks, fit_specs: Sequence[tuple[tuple[int, ...], float]] = ()
    ) -> list[LinearPredictor | None]:
        """Like :meth:`fit_all`, but on cached blocks; each fit pools the rows of its model ids."""
        input_cols = blocks.inputs
        matrices = blocks.matrices
        if self.log_inputs:
            matrices = matrices.mapValues(
                lambda x: np.vstack([x[0], np.sign(x[1:]) * np.log1p(np.abs(x[1:]))])
            )
        grouped = GroupedRows(matrices, [model_ids for model_ids, _ in fit_specs])
        l2_strengths = np.array(
            [penalty for _, penalty in fit_specs] or [self.penalty]
        )[:, None]
        penalties = l2_strengths * np.pad(grouped.factor, ((0, 0), (1, 0))) ** 2

        def objective(weights: np.ndarray) -> Derivatives:
            unpenalised = grouped.derivatives(self.loss, weights)
            return Derivatives(
                unpenalised.loss + (penalties * weights**2).sum(axis=1) / 2,
                unpenalised.gradient + penalties * weights,
                unpenalised.curvature
                + penalties[:, :, None] * np.eye(weights.shape[1]),
                unpenalised.score_range,
            )

        initial_weights = np.zeros(penalties.shape)
        initial_weights[:, 0] = (
            np.log(grouped.label_mean) if self.log_link else grouped.label_mean
        )
        standardised_weights, final_derivatives = minimise(objective, initial_weights)

        coefficients = standardised_weights[:, 1:] * grouped.factor
        intercepts = standardised_weights[:, 0] - (coefficients * grouped.mean).sum(
            axis=1
        )
        score_ranges = final_derivatives.score_range + [-_SCORE_MARGIN, _SCORE_MARGIN]
        return [
            (
                LinearPredictor(
                    float(intercept),
                    [name for name, weight in zip(input_cols, weights) if weight],
                    weights[weights != 0].tolist(),
                    score_range.tolist() if self.log_link else None,
                    self.log_inputs,
                )
                if np.isfinite(intercept)
                else None
            )
            for intercept, weights, score_range in zip(
                intercepts, coefficients, score_ranges
            )
        ]
