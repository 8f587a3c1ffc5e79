"""Fit many gradient-boosted models in a batch, with one Spark aggregation per tree level.

Spark ML keeps a dense copy of all features for every fit and scans it for every level. Here all
settings, folds and scopes share each pass, over blocks with two bytes per row and feature. Tasks
build partial histograms, a shuffle sums them per model, and only the best splits are collected.
Thresholds, row samples and losses match the Spark ML estimator, and so do the trees, except where
two splits tie.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from promolens.functions.expressions import double_literal
from promolens.functions.frames import union_all
from promolens.models.trees import (
    Bins,
    update_histogram,
    find_best_splits,
    predict_margins,
)

_ROWS_FOR_THRESHOLDS = 10_000
_BATCHES_PER_BLOCK = 6
_UNKNOWN_OFFER_MESSAGE = "The model was not trained on one of these offers."
_MIN_ROWS_PER_TASK = 500_000
_MAX_ROWS_PER_TASK = 4_000_000

# Node IDs and the sum of any two ranks must fit in one byte.
_MAX_DEPTH, _MAX_BINS = 7, 128
_SUPPORTED_PARAMETERS = {
    "maxIter",
    "maxDepth",
    "maxBins",
    "stepSize",
    "subsamplingRate",
    "minInstancesPerNode",
    "minInfoGain",
    "seed",
}


@dataclass(frozen=True)
class TreeSummary:
    """Summary of fitted trees, with the same attribute names as ``pyspark.ml`` ensembles."""

    getNumTrees: int
    featureImportances: Sequence[float]


@dataclass(frozen=True)
class BoostedPredictor:
    """A tree ensemble over ``inputs``, plus indicator and interaction terms for any ``offers``."""

    loss: str
    inputs: Sequence[str]
    offers: Sequence[str]
    trees: Sequence[dict]

    @property
    def model(self) -> TreeSummary:
        """The number of trees and the feature importances, as fractions of total split gain."""
        num_inputs = len(self.inputs)
        shared_gains = np.zeros(num_inputs)
        offer_gains = np.zeros((len(self.offers), num_inputs + 1))
        for split in (split for tree in self.trees for split in tree["splits"]):
            gains = (
                shared_gains if split["group"] is None else offer_gains[split["group"]]
            )
            gains[
                num_inputs if split["feature"] is None else split["feature"]
            ] += split["gain"]
        gains = np.concatenate(
            [
                shared_gains,
                offer_gains[:, num_inputs],
                offer_gains[:, :num_inputs].ravel(),
            ]
        )
        return TreeSummary(len(self.trees), (gains / (gains.sum() or 1.0)).tolist())

    @property
    def function(self) -> Callable[[Mapping[str, np.ndarray]], np.ndarray]:
        """A prediction function over named arrays that executors can run without this package."""
        loss = self.loss
        inputs = self.inputs
        trees = self.trees

        def predict(columns: Mapping[str, np.ndarray]) -> np.ndarray:
            features = [columns[name] for name in inputs]
            offer_indices = columns.get("_offer", np.zeros(len(features[0]), np.uint8))
            margin = predict_margins(
                trees, (features, features), offer_indices, "threshold"
            )
            return 1 / (1 + np.exp(-2 * margin)) if loss == "logistic" else margin

        return predict

    @property
    def column(self) -> Column:
        """The probability of label 1, or the predicted amount. An unknown offer fails the job."""
        predict_fn = self.function
        inputs = self.inputs
        offers = list(self.offers)

        def score(*arrays: pa.Array) -> pa.Array:
            columns = {name: array.to_numpy() for name, array in zip(inputs, arrays)}
            if offers:
                offer_indices = pc.index_in(
                    arrays[-1], pa.array(offers, arrays[-1].type)
                )
                if offer_indices.null_count:
                    raise ValueError(_UNKNOWN_OFFER_MESSAGE)
                columns["_offer"] = offer_indices.to_numpy()
            return pa.array(predict_fn(columns))

        feature_cols = [expr(f"double({name})") for name in inputs]
        return arrow_udf(score, "double")(
            *feature_cols, *(["offer_id"] if offers else [])
        )

    def for_offers(self, offer_ids: Sequence[str]) -> Column:
        """Return an array column with one :attr:`column` prediction per offer in ``offer_ids``."""
        predict_fn, inputs = self.function, self.inputs
        index_by_offer = {
            offer: offer_index for offer_index, offer in enumerate(self.offers)
        }
        offer_indices = [index_by_offer.get(offer) for offer in offer_ids]

        def score(*arrays: pa.Array) -> pa.Array:
            if None in offer_indices:
                raise ValueError(_UNKNOWN_OFFER_MESSAGE)
            columns = {name: array.to_numpy() for name, array in zip(inputs, arrays)}
            scores = np.empty((len(offer_indices), num_rows := len(arrays[0])))
            for i, offer_index in enumerate(offer_indices):
                scores[i] = predict_fn(
                    columns | {"_offer": np.full(num_rows, offer_index)}
                )
            return pa.ListArray.from_arrays(
                np.arange(num_rows + 1) * len(scores), scores.T.ravel()
            )

        return arrow_udf(score, "array<double>")(
            *[expr(f"double({name})") for name in inputs]
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as the column ``output_col``."""
        return df.withColumn(output_col, self.column)


@dataclass(frozen=True)
class TrainingSet:
    """``size`` rows in deterministic order, with ``label`` and, if there are offers, ``_offer``."""

    rows: DataFrame
    size: int
    inputs: tuple[str, ...]
    offers: tuple[str, ...] = ()


def supports_batched_fit(learner: object) -> bool:
    """Return whether :func:`fit_boosted` supports the learner and all of its parameters."""
    return (
        type(learner) in (GBTClassifier, GBTRegressor)
        and all(
            param.name in _SUPPORTED_PARAMETERS
            for param in filter(learner.isSet, learner.params)
        )
        and 1 <= learner.getMaxDepth() <= _MAX_DEPTH
        and 2 <= learner.getMaxBins() <= _MAX_BINS
        and min(learner.getMaxIter(), learner.getMinInstancesPerNode()) >= 1
        and all(
            0 < rate <= 1
            for rate in (learner.getStepSize(), learner.getSubsamplingRate())
        )
    )


def fit_boosted(
    fits: Sequence[tuple[GBTClassifier | GBTRegressor, TrainingSet]],
    tasks: int | None = None,
) -> list[BoostedPredictor]:
    """Fit each estimator on its full training set, in only as many passes as the largest model needs."""
    if not fits:
        return []
    models, models_by_source = [], {}
    for learner, dataset in fits:
        model = {
            name: learner.getOrDefault(name)
            for name in (*_SUPPORTED_PARAMETERS, "lossType")
        }
        models.append(model | {"trees": [_new_tree(model, 1.0)], "level": 0})
        key = dataset, model["seed"], model["maxBins"], model["lossType"]
        models_by_source.setdefault(key, []).append(models[-1])

    sources, samples, bin_shapes = [], [], []
    for source_id, ((dataset, seed, bins, _), source_models) in enumerate(
        models_by_source.items()
    ):
        sources.append(_prepare_source(source_id, dataset, source_models))
        fraction = max(bins**2, _ROWS_FOR_THRESHOLDS) / dataset.size
        samples.append(
            _sample_for_thresholds(sources[-1].drop("drawn"), fraction, seed)
        )
        bin_shapes.append((max(len(dataset.offers), 1), bins))

    sc = sources[0].sparkSession.sparkContext
    cached_rows = sum(key[0].size for key in models_by_source)
    scanned_rows = sum(dataset.size for _, dataset in fits)
    cores = min(sc.defaultParallelism, math.ceil(scanned_rows / _MIN_ROWS_PER_TASK))
    tasks = tasks or cores * math.ceil(cached_rows / _MAX_ROWS_PER_TASK / cores)
    bins = sc.broadcast(_find_bins(union_all(samples), bin_shapes))
    blocks = _blocks(union_all(sources), bins, tasks).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        active_models = dict(enumerate(models))
        while active_models:
            for model_id, (splits, node_means) in _find_next_splits(
                blocks, bins, active_models
            ):
                if not _grow_tree(active_models[model_id], splits, node_means):
                    del active_models[model_id]
    finally:
        blocks.unpersist()
        bins.unpersist()
    return [
        BoostedPredictor(
            model["lossType"], dataset.inputs, dataset.offers, model["trees"]
        )
        for model, (_, dataset) in zip(models, fits)
    ]


def _new_tree(model: dict, weight: float) -> dict:
    return {
        "weight": weight,
        "splits": [],
        "values": [0.0] * 2 ** (model["maxDepth"] + 1),
    }


def _grow_tree(model: dict, splits: list[dict], node_means: dict[int, float]) -> bool:
    """Add a level to the model's last tree and return whether the model needs another pass."""
    tree = model["trees"][-1]
    tree["splits"] += splits
    for node, mean in node_means.items():
        tree["values"][node] = mean
    model["level"] += 1
    if not splits or model["level"] == model["maxDepth"]:
        if len(model["trees"]) == model["maxIter"]:
            return False
        model["level"] = 0
        model["trees"].append(_new_tree(model, model["stepSize"]))
    return True


def _prepare_source(
    source_id: int, dataset: TrainingSet, models: list[dict]
) -> DataFrame:
    """Return the training rows with per-tree subsampling flags in the ``drawn`` column.

    Also updates each model in place with its source ID and its indices into ``drawn``.
    """
    sample_exprs = {}
    for model in models:
        model["source"], model["draws"] = source_id, []
        for tree_index in range(
            model["maxIter"] if model["subsamplingRate"] < 1 else 0
        ):
            sample_expr = f"rand({model['seed'] + tree_index + 1}) < {double_literal(model['subsamplingRate'])}"
            model["draws"].append(
                sample_exprs.setdefault(sample_expr, len(sample_exprs))
            )
    label_expr = "2 * label - 1" if models[0]["lossType"] == "logistic" else "label"
    return dataset.rows.selectExpr(
        f"{source_id} AS source",
        f"double({label_expr}) AS label",
        "int(_offer) AS offer" if dataset.offers else "0 AS offer",
        f"array({', '.join(f'double({name})' for name in dataset.inputs)}) AS inputs",
        f"CAST(array({', '.join(sample_exprs)}) AS ARRAY<BOOLEAN>) AS drawn",
    )


def _sample_for_thresholds(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the rows Spark ML uses for split thresholds; ``DataFrame.sample`` would pick others."""
    if fraction >= 1:
        return df
    spark = df.sparkSession
    rng = getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(seed)
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, rng.nextInt())
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _find_bins(
    samples: DataFrame, bin_shapes: list[tuple[int, int]]
) -> dict[int, bytes]:
    """Compute the :class:`Bins` for each source, pickled together with the class definition."""

    def compute_source_bins(table: pa.Table) -> pa.Table:
        source_id = table["source"][0].as_py()
        features = pc.list_flatten(table["inputs"]).to_numpy().reshape(len(table), -1).T
        bins = Bins(features, table["offer"].to_numpy(), *bin_shapes[source_id])
        return pa.table({"source": [source_id], "bins": [cloudpickle.dumps(bins)]})

    bins_df = samples.groupBy("source").applyInArrow(
        compute_source_bins, "source BIGINT, bins BINARY"
    )
    return {source_id: bytes(bins) for source_id, bins in bins_df.collect()}


def _blocks(df: DataFrame, bins: Broadcast, num_partitions: int) -> RDD:
    """Bin the rows, pack them into per-source blocks of a few Arrow batches, and repartition evenly."""

    def to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
        return pc.list_flatten(list_column).to_numpy().reshape(len(list_column), -1).T

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while block_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
            combined = pa.Table.from_batches(block_batches)
            for source_id in pc.unique(combined["source"]).to_pylist():
                table = combined.filter(pc.equal(combined["source"], source_id))
                offer_indices = table["offer"].to_numpy()
                block = {
                    "source": source_id,
                    "label": table["label"].to_numpy(),
                    "group": offer_indices.astype(
                        np.min_scalar_type(offer_indices.max())
                    ),
                    "ranks": pickle.loads(bins.value[source_id]).ranks(
                        to_matrix(table["inputs"]), offer_indices
                    ),
                    "drawn": np.packbits(to_matrix(table["drawn"]), axis=1),
                }
                yield pa.record_batch({"block": [pickle.dumps(block)]})

    blocks_df = df.mapInArrow(pack_blocks, "block BINARY").repartition(num_partitions)
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def _find_next_splits(
    blocks: RDD, bins: Broadcast, models: dict[int, dict]
) -> list[tuple[int, tuple]]:
    """Find the next splits for every model in a single pass over the blocks."""

    def build_histograms(partition: Iterator[dict]) -> Iterator[tuple[int, np.ndarray]]:
        for source_id, group in groupby(
            sorted(partition, key=itemgetter("source")), itemgetter("source")
        ):
            source_blocks = list(group)
            source_bins = pickle.loads(bins.value[source_id])
            for model_id, model in models.items():
                if model["source"] != source_id:
                    continue
                histogram = source_bins.empty_histogram(2 ** model["level"])
                sample_mask = 1
                for block in source_blocks:
                    if model["draws"]:
                        packed_mask = block["drawn"][
                            model["draws"][len(model["trees"]) - 1]
                        ]
                        sample_mask = np.unpackbits(
                            packed_mask, count=len(block["label"])
                        )
                    update_histogram(
                        histogram, model["trees"], model["lossType"], block, sample_mask
                    )
                yield model_id, histogram

    def select_splits(model_histogram: tuple[int, np.ndarray]) -> tuple[int, tuple]:
        model_id, histogram = model_histogram
        model = models[model_id]
        constraints = model["minInstancesPerNode"], model["minInfoGain"]
        return model_id, find_best_splits(
            histogram, pickle.loads(bins.value[model["source"]]), *constraints
        )

    histograms = blocks.mapPartitions(build_histograms)
    if (num_partitions := blocks.getNumPartitions()) > 1:
        histograms = histograms.reduceByKey(add, min(num_partitions, len(models)))
    return histograms.map(select_splits).collect()
