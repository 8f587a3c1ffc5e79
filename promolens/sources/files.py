"""Small-file I/O and folder listings on any Hadoop file system configured for the cluster."""

import json
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet. Deleting and overwriting are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self, name: str = "") -> tuple[Any, Any]:
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        file_system, hadoop_path = self._locate(name)
        return file_system.exists(hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, hadoop_path = self._locate()
        if not file_system.exists(hadoop_path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
        )

    def create(self, name: str, content: bytes = b"") -> None:
        """Write a new file, failing if it already exists."""
        file_system, hadoop_path = self._locate(name)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        """Write a small JSON document as a new file."""
        self.create(name, json.dumps(document, indent=2).encode())

    def read_json(self, name: str) -> Any:
        """Read a small JSON document."""
        file_system, hadoop_path = self._locate(name)
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
