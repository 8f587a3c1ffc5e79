"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

LOCAL_FOLDER_ENV_VAR = "PROMOLENS_LOCAL_SCRATCH"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors.

    A cluster must configure a checkpoint directory. Local sessions without one fall back to the
    environment variable named by :data:`LOCAL_FOLDER_ENV_VAR`, then to the warehouse directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = os.environ.get(LOCAL_FOLDER_ENV_VAR) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/promolens-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame to shared storage so it can be reused and survives executor loss.

    Uses Parquet instead of a checkpoint so that consumers benefit from column pruning.
    Unlike the default codec, Zstandard also compresses random IDs, which make up most of the bytes.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_by_key(rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Like :func:`materialize`, but bucketed so windows, groups and joins on ``key`` avoid a shuffle.

    ``rows`` should already be hash-partitioned by ``key`` into ``num_buckets`` partitions, giving
    one file per bucket. Spark reads bucketing metadata only from the catalog, so an external table
    is registered and then dropped once the returned DataFrame is resolved.
    """
    spark = rows.sparkSession
    table_name = f"promolens_{uuid.uuid4().hex}"
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = rows.write.bucketBy(num_buckets, key).option(
        "path", new_scratch_path(spark, "table")
    )
    writer.saveAsTable(table_name, "parquet", compression="zstd")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
