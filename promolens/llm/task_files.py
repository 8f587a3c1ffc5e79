"""Direct file I/O from tasks, for formats that have no Spark data source.

Each task writes to a unique hidden file and renames it on completion, so failed or retried tasks
never expose partial output. The files are considered committed once Spark has committed the
manifest table that lists them.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from promolens.sources.files import Folder

MANIFEST = "manifest"


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if the folder is not empty."""
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty.")


def resolve_uri(spark: SparkSession, folder: str) -> str:
    """Resolve a Spark path to a fully qualified URI that tasks can open with Arrow."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Hadoop and Arrow use different URI schemes for S3.
    return re.sub(
        "^s3a:", "s3:", filesystem.makeQualified(path).toUri().toASCIIString()
    )


@contextmanager
def create_file(address: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, and rename the file to ``name`` on success."""
    filesystem, path = fs.FileSystem.from_uri(address)
    filesystem.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(address: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = fs.FileSystem.from_uri(address)
    return filesystem.open_input_file(f"{path}/{name}")
