"""Batched fitting of many small linear models, with one Spark aggregation per Newton step.

Fitting a model per offer and fold with Spark ML would scan the rows once per model and iteration,
and its direct solver cannot handle collinear features such as the gender flags. Here the rows are
read once and cached as matrices. Tasks compute partial sums of every model's gradient and Hessian,
and one shuffle merges them. Only those small matrices leave the executors, and a pseudo-inverse
handles the collinearity.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

MAX_PASSES = 100
_RELATIVE_NOISE = 1e-12

# Each maps label y and linear score z to the loss and its first and second derivatives w.r.t. z.
LOSSES = {
    "squared": lambda y, z: ((z - y) ** 2 / 2, z - y, np.ones_like(z)),
    "gamma": lambda y, z: ((ratio := y * np.exp(-z)) + z, 1 - ratio, ratio),
    "tweedie": lambda y, z: (
        (sqrt_mu := np.exp(z / 2)) + (ratio := y / sqrt_mu),
        (sqrt_mu - ratio) / 2,
        (sqrt_mu + ratio) / 4,
    ),
    "logistic": lambda y, z: (
        np.logaddexp(0, z) - y * z,
        1 / (1 + np.exp(-z)) - y,
        1 / (2 + np.exp(z) + np.exp(-z)),
    ),
}


@dataclass(frozen=True)
class Derivatives:
    """Loss, gradient and Hessian (``curvature``) of several objectives, indexed along axis 0."""

    loss: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray
    score_range: np.ndarray | None = None


class RowBlocks:
    """Context manager that caches rows with a label ``y`` and a ``model`` ID as matrix blocks.

    Each element of ``matrices`` pairs a model ID with a block of its data: the label, followed by
    the ``inputs``.
    """

    def __init__(self, df: DataFrame, inputs: Sequence[str]):
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                model_ids, *columns = (
                    column.to_numpy(zero_copy_only=False) for column in batch
                )
                values = np.array(columns)
                for model_id in np.unique(model_ids).tolist():
                    block = model_id, values.compress(model_ids == model_id, axis=1)
                    yield pa.record_batch({"block": [pickle.dumps(block)]})

        cast_exprs = [f"double({name}) AS {name}" for name in ("y", *inputs)]
        blocks_df = df.selectExpr("model", *cast_exprs).mapInArrow(
            serialize_blocks, "block BINARY"
        )
        self.inputs = inputs
        self.matrices = blocks_df.rdd.map(lambda row: pickle.loads(row.block))
        # Populate the cache eagerly, or concurrent fits would each read and cache the rows.
        self.matrices.persist(StorageLevel.MEMORY_AND_DISK).count()

    def __enter__(self) -> "RowBlocks":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.unpersist()

    def unpersist(self) -> None:
        """Release the cached blocks."""
        self.matrices.unpersist()


class GroupedRows:
    """The matrices of :class:`RowBlocks`, standardised within each model.

    Arrays have one entry per model that has rows, in the order of ``models``. If ``fits`` is given,
    they have one per fit instead; each fit lists the model IDs whose rows are pooled to train it.
    Index 0 of every weight vector is the intercept.
    """

    def __init__(self, matrices: RDD, fits: Sequence[tuple[int, ...]] = ()):
        def compute_moments(values: np.ndarray) -> tuple:
            return values.shape[1], values.mean(axis=1), values.var(axis=1)

        def merge_moments(left: tuple, right: tuple) -> tuple:
            weight = right[0] / (left[0] + right[0])
            delta = right[1] - left[1]
            variance = (1 - weight) * (left[2] + weight * delta**2) + weight * right[2]
            return left[0] + right[0], left[1] + weight * delta, variance

        moments = (
            matrices.mapValues(compute_moments)
            .reduceByKey(merge_moments)
            .collectAsMap()
        )
        fits = fits or [(model_id,) for model_id in sorted(moments)]
        fit_moments = [
            reduce(merge_moments, (moments[i] for i in fit if i in moments))
            for fit in fits
        ]
        _, means, variances = map(np.array, zip(*fit_moments))
        mean = means[:, 1:]
        std = np.sqrt(variances[:, 1:])
        has_variance = std > _RELATIVE_NOISE * np.abs(mean)
        self.models = np.array(sorted(moments))
        self.label_mean = means[:, 0]
        self.mean = mean
        self.deviation = np.where(has_variance, std, 0.0)
        self.factor = np.divide(1.0, std, out=np.zeros_like(std), where=has_variance)
        self._matrices = matrices
        self._fits_by_model = defaultdict(list)
        for fit_index, model_ids in enumerate(fits):
            for model_id in model_ids:
                self._fits_by_model[model_id].append(fit_index)

    def derivatives(self, loss: str, weights: np.ndarray) -> Derivatives:
        """Compute the loss and derivatives in one pass; ``weights`` are for standardised inputs."""
        scale = np.pad(self.factor, ((0, 0), (1, 0)), constant_values=1.0)
        sums = self._sums(LOSSES[loss], weights * scale)
        losses, gradients, hessians, z_min, z_max = map(
            np.array, zip(*(sums[i] for i in sorted(sums)))
        )
        return Derivatives(
            loss=losses,
            gradient=gradients * scale,
            curvature=hessians * scale[:, :, None] * scale[:, None, :],
            score_range=np.column_stack([z_min, z_max]),
        )

    def _sums(self, loss: Callable, weights: np.ndarray) -> dict[int, tuple]:
        """Aggregate the loss, gradient, Hessian, and minimum and maximum score of each fit."""
        fits_by_model = self._fits_by_model
        means = np.pad(self.mean, ((0, 0), (1, 0)))

        def aggregate_block(
            block: tuple[int, np.ndarray],
        ) -> Iterator[tuple[int, tuple]]:
            model_id, values = block
            for fit_index in fits_by_model[model_id]:
                x = values - means[fit_index, :, None]
                x[0] = 1.0
                # A step that overshoots may overflow; the line search then halves it.
                with np.errstate(all="ignore"):
                    losses, grad, hess = loss(values[0], z := weights[fit_index] @ x)
                    sums = losses.sum(), x @ grad, (x * hess) @ x.T, z.min(), z.max()
                yield fit_index, sums

        def merge_aggregates(left: tuple, right: tuple) -> tuple:
            reducers = np.add, np.add, np.add, np.minimum, np.maximum
            with np.errstate(all="ignore"):
                return tuple(
                    reducer(*pair) for reducer, *pair in zip(reducers, left, right)
                )

        num_partitions = min(self._matrices.getNumPartitions(), len(weights))
        return (
            self._matrices.flatMap(aggregate_block)
            .reduceByKey(merge_aggregates, num_partitions)
            .collectAsMap()
        )


def pseudo_inverse(curvature: np.ndarray) -> np.ndarray:
    """Return the pseudo-inverse of one or more Hessians, normalising for feature scale."""
    scale = np.sqrt(np.diagonal(curvature, axis1=-2, axis2=-1))
    scale[scale == 0] = 1.0
    scale_matrix = scale[..., :, None] * scale[..., None, :]
    return (
        np.linalg.pinv(curvature / scale_matrix, _RELATIVE_NOISE, hermitian=True)
        / scale_matrix
    )


def _dense_newton_step(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return -pseudo_inverse(curvature) @ gradient


def minimise(
    evaluate: Callable[[np.ndarray], Derivatives],
    start: np.ndarray,
    tolerance: float = 1e-8,
    newton_step: Callable[[np.ndarray, np.ndarray], np.ndarray] = _dense_newton_step,
) -> tuple[np.ndarray, Derivatives]:
    """Minimise a batch of convex objectives using Newton's method with step halving.

    An objective converges once a step's mean squared change in the scores is within ``tolerance``.
    Returns the weights after that step, and the derivatives before it. An objective that has not
    converged after :data:`MAX_PASSES` gets NaN weights, and does not affect the others.
    """
    weights = start.astype(float)
    step = np.zeros(start.shape)
    best_loss = np.full(len(start), np.inf)
    converged = np.zeros(len(start), dtype=bool)
    for _ in range(MAX_PASSES):
        derivatives = evaluate(weights + step)
        improved = derivatives.loss <= best_loss + _RELATIVE_NOISE * np.abs(best_loss)
        step[~improved & ~converged] /= 2
        for i in np.flatnonzero(improved):
            weights[i] += step[i]
            best_loss[i] = derivatives.loss[i]
            step[i] = newton_step(derivatives.gradient[i], derivatives.curvature[i])
            newton_decrement_sq = -derivatives.gradient[i] @ step[i]
            converged[i] = (
                newton_decrement_sq <= tolerance * derivatives.curvature[i, 0, 0].sum()
            )
        if converged.all():
            break
    return np.where(converged[:, None], weights + step, np.nan), derivatives
