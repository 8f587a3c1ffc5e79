"""Materialize DataFrames in shared storage to truncate lineage and survive executor loss."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from promolens.sources.scratch import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table, by default in shared scratch storage, and read it back.

    Shuffle files are not needed after the write finishes, so Spark is configured to delete them
    immediately instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """A temporary directory for one run's intermediate tables, deleted when the context exits."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._numbers = itertools.count()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The result is valid until the context exits."""
        return store(df, f"{self._folder}/{next(self._numbers)}")

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
