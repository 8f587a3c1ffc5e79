"""Reproducible training and prediction with any ``pyspark.ml`` estimator."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from promolens.models.boosting import BoostedPredictor
from promolens.models.linear import LinearPredictor
from promolens.models.logistic import LogisticPredictor

MAX_ROWS_PER_PARTITION = 1_000_000
_ROWS_FOR_ONE_TASK = 5_000


@dataclass(frozen=True)
class SparkPredictor:
    """A fitted ``pyspark.ml`` model that reads the vector column ``features``."""

    model: Transformer

    @classmethod
    def fit(cls, estimator: Estimator, df: DataFrame) -> "SparkPredictor":
        """Fit a copy of the estimator, so that the original can be shared between threads."""
        return cls(estimator.copy().fit(df))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``: the probability of label 1 if available, otherwise the prediction."""
        scored_df = self.model.transform(df)
        new_cols = set(scored_df.columns) - set(df.columns)
        score = (
            vector_to_array("probability")[1]
            if "probability" in new_cols
            else scored_df.prediction
        )
        return scored_df.withColumn(output_col, score).drop(*(new_cols - {output_col}))


Predictor = SparkPredictor | BoostedPredictor | LinearPredictor | LogisticPredictor


def repartition_for_training(
    df: DataFrame, keys: Sequence[str], n_rows: int, n_partitions: int | None = None
) -> DataFrame:
    """Repartition and sort by ``keys`` so the layout depends only on the data and ``n_partitions``.

    Spark ML samples by partition and position, so a seed alone does not make a fit reproducible.
    By default, small tables get few partitions, because every level of every tree runs a Spark job.
    """
    default_partitions = max(
        math.sqrt(n_rows / _ROWS_FOR_ONE_TASK), n_rows / MAX_ROWS_PER_PARTITION, 1
    )
    return df.repartition(
        n_partitions or math.ceil(default_partitions), *keys
    ).sortWithinPartitions(*keys)
