"""Input table readers and versioned output tables that make interrupted jobs safe to rerun.

Results are never overwritten. Each write goes to a new numbered subfolder and is committed by
creating an empty marker file in it. Readers never see a partial write, an interrupted write leaves
the previous version readable, and nothing relies on folder renames, which are not atomic on object
stores. Only one job should write to a folder at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from promolens.sources.files import Folder
from promolens.sources.schemas import INPUTS

FINISHED_MARKER = "_FINISHED"
_VERSION_NAME_PATTERN = re.compile(
    r"v(?P<number>\d+)-(?:(?P<label>[\w.-]+)-)?[0-9a-f]{8}"
)

# Escape quotes by doubling them and preserve whitespace so that any string round-trips.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so keep each one small enough for a single task.
_CSV_ROWS_PER_FILE = 1_000_000


def read_input(
    spark: SparkSession, folder: str, name: str, extension: str = "parquet"
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` or the JSON Lines ``<folder>/<name>.json``.

    The path may be a single file or a folder of part files. A line that does not match the schema
    fails the read; use :mod:`promolens.sources.json_lines` for untrusted input.
    """
    reader = spark.read.schema(INPUTS[name]).option("mode", "FAILFAST")
    return reader.format(extension).load(f"{folder}/{name}.{extension}")


@dataclass(frozen=True)
class Version:
    """A table version with its sequence number, optional label and folder."""

    number: int
    label: str | None
    folder: Folder


class VersionStore:
    """Manages the versions stored under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._known_finished: set[str] = set()

    def _is_finished(self, version: Version) -> bool:
        if version.folder.path not in self._known_finished and version.folder.has(
            FINISHED_MARKER
        ):
            self._known_finished.add(version.folder.path)
        return version.folder.path in self._known_finished

    def _attempts(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self.folder.names())
        )
        attempts = [
            Version(int(m["number"]), m["label"], self.folder / m[0]) for m in matches
        ]
        return sorted(attempts, key=lambda version: version.number)

    def finished(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return [version for version in self._attempts() if self._is_finished(version)]

    def latest(self) -> Version:
        """Return the latest committed version."""
        for version in reversed(self._attempts()):
            if self._is_finished(version):
                return version
        raise FileNotFoundError(
            f"Nothing complete has been saved in {self.folder.path}"
        )

    @contextmanager
    def publish(self, label: str | None = None, after: int = 0) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without error.

        Its number is greater than ``after`` and than that of any existing version, committed or not.
        """
        number = max([after, *(version.number for version in self._attempts())]) + 1
        name = "-".join(filter(None, [f"v{number:06d}", label, uuid.uuid4().hex[:8]]))
        if not _VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"A label may hold only letters, digits and '_.-', unlike {label!r}."
            )
        version = Version(number, label, self.folder / name)
        yield version
        version.folder.create(FINISHED_MARKER)


class SavedTable:
    """A versioned Parquet table with an explicit schema. Reads use the latest committed version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = list(partition_by)
        self.versions = VersionStore(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions.finished())

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._load(self.versions.latest().folder.path)

    def write(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with a new version and read it back."""
        with self.versions.publish() as version:
            self._save(df, version.folder.path)
        return self._load(version.folder.path)

    def ensure(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first building and writing it if no committed version exists."""
        return self.read() if self.exists() else self.write(build())

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path, partitionBy=self.partition_by)

    def _load(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)


class CsvTable(SavedTable):
    """A versioned CSV table with a header. Nulls are empty fields and empty strings are ``""``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        compression: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.compression = compression

    def _save(self, df: DataFrame, path: str) -> None:
        writer = df.write.options(**_CSV_DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE)
        writer.option("zlib.compress.level", "BEST_SPEED").csv(
            path, compression=self.compression
        )

    def _load(self, path: str) -> DataFrame:
        # Spark reads any field equal to nullValue as null, which by default includes quoted empty
        # strings. With a sentinel that never occurs, only unquoted empty fields become null.
        options = {**_CSV_DIALECT, "multiLine": True, "nullValue": uuid.uuid4().hex}
        return (
            self.spark.read.schema(self.schema)
            .options(**options, mode="FAILFAST")
            .csv(path)
        )


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new version of the Parquet table at ``path`` and read it back."""
    return SavedTable(df.sparkSession, path, df.schema.toDDL(), partition_by).write(df)
