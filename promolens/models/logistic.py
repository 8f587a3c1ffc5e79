"""L2-penalised logistic regression on the completion design matrix."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from promolens.functions.expressions import json_literal
from promolens.models.design import CompletionDesign
from promolens.models.newton import (
    Derivatives,
    GroupedRows,
    RowBlocks,
    pseudo_inverse,
    minimise,
)
from promolens.operators.features import FEATURES

_WIDTH = len(FEATURES) + 1


def _flatten_coefficients(coef_blocks: np.ndarray) -> np.ndarray:
    """Flatten the shared and per-offer blocks into design matrix order, intercept first."""
    return np.concatenate(
        [coef_blocks[0], coef_blocks[1:, 0], coef_blocks[1:, 1:].ravel()]
    )


def _coefficients_per_offer(coefficients: np.ndarray, n_offers: int) -> np.ndarray:
    """Return each offer's effective intercept and weights from the flattened coefficients."""
    shared, indicators, interactions = np.split(
        coefficients, [_WIDTH, _WIDTH + n_offers]
    )
    return shared + np.column_stack([indicators, interactions.reshape(n_offers, -1)])


@dataclass(frozen=True)
class LogisticPredictor:
    """A fitted logistic model; ``coefficients`` holds the intercept, then one weight per term."""

    offers: Sequence[str]
    coefficients: Sequence[float]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of label 1 as ``output_col``."""
        offer_coefs = _coefficients_per_offer(
            np.array(self.coefficients), len(self.offers)
        )
        coef_lookup = json_literal(offer_coefs.tolist(), "ARRAY<ARRAY<DOUBLE>>")
        log_odds = " + ".join(
            f"_w[{i}] * {name}" for i, name in enumerate(["1", *FEATURES])
        )
        return (
            CompletionDesign(tuple(self.offers))
            .number_offers(df)
            .selectExpr("*", f"{coef_lookup}[int(_offer)] AS _w")
            .selectExpr(
                "* EXCEPT (_offer, _w)", f"1 / (1 + exp(-({log_odds}))) AS {output_col}"
            )
        )


@dataclass(frozen=True)
class LogisticLearner:
    """Minimises the log loss plus ``penalty`` times half the squared norm of the unscaled weights.

    Only the shared terms and those of its own offer are nonzero for a receipt, so the gradient and
    Hessian can be built from one small matrix per offer. Newton's method then needs about five
    passes over the data, whereas a gradient method needs well over a hundred.
    """

    penalty: float = 1.0

    def fit(
        self, df: DataFrame, design: CompletionDesign, label_col: str
    ) -> LogisticPredictor:
        """Fit on rows with an ``offer_id``, the twelve features and both label classes."""
        indexed_df = design.number_offers(df).selectExpr(
            *FEATURES, "int(_offer) AS model", f"double({label_col}) AS y"
        )
        with RowBlocks(indexed_df, FEATURES) as blocks:
            return self._fit(GroupedRows(blocks.matrices), design, label_col)

    def _fit(
        self, grouped: GroupedRows, design: CompletionDesign, label_col: str
    ) -> LogisticPredictor:
        # Per-offer linear transforms from raw feature weights to standardised feature weights.
        transforms = (
            np.eye(_WIDTH) * np.insert(grouped.deviation, 0, 1.0, axis=1)[:, :, None]
        )
        transforms[:, 0, 1:] = grouped.mean
        penalties = np.full((1 + len(grouped.models), _WIDTH), self.penalty)
        penalties[0, 0] = 0.0

        def objective(weights: np.ndarray) -> Derivatives:
            coefs = weights.reshape(penalties.shape)
            unpenalised = grouped.derivatives(
                "logistic", _batch_matvec(transforms, coefs[0] + coefs[1:])
            )
            loss = unpenalised.loss.sum() + (penalties * coefs**2).sum() / 2
            offer_grads = _batch_matvec(transforms.swapaxes(1, 2), unpenalised.gradient)
            gradient = (
                np.vstack([offer_grads.sum(axis=0), offer_grads]) + penalties * coefs
            )
            hessians = np.moveaxis(
                transforms.swapaxes(1, 2) @ unpenalised.curvature @ transforms, 0, -1
            )
            return Derivatives(loss[None], gradient.reshape(1, -1), hessians[None])

        solution, _ = minimise(
            objective, np.zeros((1, penalties.size)), 1e-6, self._newton_step
        )
        if np.isnan(solution).any():
            raise ArithmeticError(
                f"The logistic model of {label_col} did not converge."
            )
        coef_blocks = np.zeros((1 + len(design.offers), _WIDTH))
        coef_blocks[np.r_[0, 1 + grouped.models]] = solution.reshape(penalties.shape)
        return LogisticPredictor(
            design.offers, _flatten_coefficients(coef_blocks).tolist()
        )

    def _newton_step(
        self, gradient: np.ndarray, hessian_blocks: np.ndarray
    ) -> np.ndarray:
        """Eliminate the per-offer terms, solve the Schur complement system, and back-substitute.

        Offers are coupled only through the shared terms, so time and memory are linear in the
        number of offers.
        """
        grads = gradient.reshape(-1, _WIDTH)
        hessians = np.moveaxis(hessian_blocks, -1, 0)
        inv_hessians = pseudo_inverse(hessians + self.penalty * np.eye(_WIDTH))
        offer_steps = -_batch_matvec(inv_hessians, grads[1:])
        coupling = inv_hessians @ hessians
        schur = self.penalty * (np.diag(np.arange(_WIDTH) > 0) + coupling.sum(axis=0))
        shared_step = -pseudo_inverse(schur) @ (
            grads[0] + _batch_matvec(hessians, offer_steps).sum(axis=0)
        )
        return np.vstack([shared_step, offer_steps - coupling @ shared_step]).ravel()


def _batch_matvec(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.einsum("oij,oj->oi", matrices, vectors)
