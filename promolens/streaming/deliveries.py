"""Shared streaming infrastructure: file source, checkpointing and exactly-once micro-batches.

Events can arrive weeks late and must not be dropped, so a watermark cannot bound the state store.
Jobs deduplicate against their own output tables instead, which are cheap to read with columnar
scans and require no executor state.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

MAX_BROADCAST_HASHES = 2_000_000


def filter_new_rows(
    batch_df: DataFrame,
    existing_df: DataFrame,
    key_cols: Sequence[str],
    rising: str,
    max_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return the distinct rows of ``batch_df`` whose key is not already in ``existing_df``.

    ``rising`` is a numeric key column that tends to increase across batches, so min/max statistics
    let the scan skip most existing files. For small batches, key hashes are also broadcast so that
    only existing rows with a matching hash are shuffled.
    """
    row_count, lower_bound = batch_df.selectExpr(
        "count(*)", f"coalesce(min({rising}), 0)"
    ).first()
    candidates_df = existing_df.filter(f"{rising} >= {lower_bound}")
    if row_count <= max_hashes:
        key_hash_expr = f"xxhash64({', '.join(key_cols)}) AS key_hash"
        hashes_df = broadcast(batch_df.selectExpr(key_hash_expr))
        candidates_df = candidates_df.selectExpr(*key_cols, key_hash_expr).join(
            hashes_df, "key_hash", "left_semi"
        )
    return batch_df.distinct().join(candidates_df, list(key_cols), "left_anti")


class DeliveryStream(ABC):
    """Base class for jobs that ingest files from a folder and maintain tables in ``output_folder``.

    The checkpoint is stored in the output folder because it must stay consistent with the tables.
    """

    input_schema: str

    def __init__(self, spark: SparkSession, output_folder: str):
        self.spark = spark
        self.tables_folder = f"{output_folder}/tables"
        self.checkpoint_folder = f"{output_folder}/checkpoint"

    @abstractmethod
    def take_in(self, batch_df: DataFrame, delivery_id: str) -> None:
        """Process one micro-batch. Must be idempotent, as Spark may replay it after a restart."""

    def start(
        self,
        input_folder: str,
        file_format: str = "parquet",
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query or resume it from its checkpoint.

        With a ``trigger_interval`` such as '1 minute', keep polling for new files. Otherwise,
        process the available files and stop.
        """
        reader = self.spark.readStream.schema(self.input_schema).format(file_format)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            reader.load(input_folder)
            .writeStream.foreachBatch(
                lambda batch_df, batch_id: self.take_in(batch_df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", self.checkpoint_folder)
            .trigger(**trigger)
            .start()
        )
