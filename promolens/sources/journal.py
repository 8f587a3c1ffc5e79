"""Append-only Parquet tables that atomically commit one batch (delivery) at a time.

Lookup tables are periodically compacted into a snapshot, which starts a new epoch (*era*) in its
own subfolder. A batch lists only the current era, and reads only that era's entries and the
snapshot partitions it needs. Earlier eras are immutable, so nothing is deleted, and an interrupted
snapshot is retried after the next batch.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from promolens.sources.files import Folder
from promolens.sources.tables import Version, VersionStore

DELIVERIES_PER_ERA = 32

_EPOCH_PREFIX = "era-"
_NOTES = "notes.json"
_DELIVERIES = "deliveries.json"


@dataclass(frozen=True)
class SnapshotSpec:
    """Settings for compacting a table into a snapshot.

    Rows are optionally reduced by ``fold``, partitioned by the SQL expression ``shelf`` and sorted
    by ``order``. ``shelf`` must evaluate to an integer in a small, fixed range.
    """

    shelf: str
    order: Sequence[str]
    fold: Callable[[DataFrame], DataFrame] | None = None


class Journal:
    """A set of tables under one folder; each batch appends to all of them atomically."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schemas: Mapping[str, str],
        snapshots: Mapping[str, SnapshotSpec] | None = None,
    ):
        self.spark = spark
        self._root = Folder(spark, path)
        self._schemas = schemas
        self._snapshots = snapshots or {}
        # The latest era's snapshot may be incomplete; the previous era's is always committed.
        self._era = max(
            sum(name.startswith(_EPOCH_PREFIX) for name in self._root.names()) - 1, 0
        )
        self._versions = self._open_era(self._era)

    def _open_era(self, era: int) -> VersionStore:
        folder = self._root / f"{_EPOCH_PREFIX}{era:06d}" if era else self._root
        return VersionStore(self.spark, folder.path)

    def _present(self) -> list[Version]:
        """Advance to the current era and return its committed versions.

        The unlabelled version is the snapshot. The first era has no snapshot.
        """
        while (next_store := self._open_era(self._era + 1)).finished():
            self._era, self._versions = self._era + 1, next_store
        return self._versions.finished()

    def version(self) -> int:
        """Return the latest version number, which increases with every batch."""
        return max((version.number for version in self._present()), default=0)

    def deliveries(self) -> list[str]:
        """Return the ids of all committed batches, oldest first."""
        batch_ids = []
        for version in self._present():
            batch_ids += (
                [version.label]
                if version.label
                else version.folder.read_json(_DELIVERIES)
            )
        return batch_ids

    def has(self, batch_id: str) -> bool:
        """Return whether a batch with this id has been committed."""
        return batch_id in self.deliveries()

    def notes(self) -> dict[str, Any]:
        """Return the metadata that the latest batch saved for the next one."""
        for version in self._present()[-1:]:
            if version.folder.has(_NOTES):
                return version.folder.read_json(_NOTES)
        return {}

    def read(
        self,
        table: str,
        near: DataFrame | None = None,
        unfolded_after: int | None = None,
    ) -> DataFrame:
        """Read a table's committed rows.

        If ``near`` is given, snapshot partitions that none of its rows map to may be pruned. Rows
        appended after version ``unfolded_after`` are read uncompacted rather than from a snapshot.
        """
        versions, era = self._present(), self._era
        max_snapshot_version = unfolded_after if table in self._snapshots else 0
        while (
            era
            and max_snapshot_version is not None
            and versions[0].number > max_snapshot_version
        ):
            era -= 1
            versions[:1] = self._open_era(era).finished()
        folders = [version.folder / table for version in versions]
        if era:
            folders[:1] = self._shelves(folders[0], self._snapshots[table], near)
        reader = self.spark.read.schema(self._schemas[table])
        return reader.parquet(*[folder.path for folder in folders])

    @staticmethod
    def _shelves(
        folder: Folder, spec: SnapshotSpec, near: DataFrame | None
    ) -> list[Folder]:
        partition_names = {name for name in folder.names() if name.startswith("shelf=")}
        if near is not None:
            partition_values = near.selectExpr(spec.shelf).distinct().collect()
            partition_names &= {f"shelf={value}" for (value,) in partition_values}
        return [folder / name for name in sorted(partition_names)]

    @contextmanager
    def append(
        self, batch_id: str, metadata: Mapping[str, Any] | None = None
    ) -> Iterator["Entry"]:
        """Open an entry whose rows and metadata are committed if the block exits without error."""
        if not batch_id:
            raise ValueError("A delivery needs a name as its label.")
        batch_count = sum(bool(version.label) for version in self._present())
        with self._versions.publish(batch_id) as version:
            yield Entry(version)
            if metadata:
                version.folder.write_json(_NOTES, metadata)
        if batch_count + 1 >= DELIVERIES_PER_ERA:
            self._open_next_era(after=version.number)

    def _open_next_era(self, after: int) -> None:
        with self._open_era(self._era + 1).publish(after=after) as version:
            for table, spec in self._snapshots.items():
                df = spec.fold(self.read(table)) if spec.fold else self.read(table)
                sort_keys = ["shelf", *spec.order]
                keyed_df = df.selectExpr("*", f"{spec.shelf} AS shelf")
                sorted_df = keyed_df.repartitionByRange(
                    *sort_keys
                ).sortWithinPartitions(*sort_keys)
                sorted_df.write.parquet(
                    (version.folder / table).path, partitionBy="shelf"
                )
            version.folder.write_json(_DELIVERIES, self.deliveries())
            version.folder.write_json(_NOTES, self.notes())


class Entry:
    """A writer for a single batch in a journal."""

    def __init__(self, version: Version):
        self.version = version

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return only those rows, read back from storage."""
        folder = self.version.folder / table
        df.write.parquet(folder.path, compression="zstd")
        return folder.spark.read.schema(df.schema).parquet(folder.path)
