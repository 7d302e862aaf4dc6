"""File and folder utilities for any file system that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

# Snappy, Spark's default, cannot compress non-repetitive text such as IDs. A codec set on the session takes precedence.
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_DEFAULT_CODEC = "zstd"


class Folder:
    """Small-file access through the Hadoop FileSystem API, using the session's credentials and URL schemes."""

    def __init__(self, spark: SparkSession, url: str):
        self.url = url.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.url).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, name: str = ""):
        return self._path_class(f"{self.url}/{name}")

    def names_descending(self) -> Iterator[str]:
        """Lazily fetch entry names in descending order. Yield nothing if the folder does not exist."""
        sorted_entries = self._fs.globStatus(self._path("*")) or []
        return (entry.getPath().getName() for entry in reversed(sorted_entries))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def size(self, name: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False without overwriting if it exists."""
        temp_path = self._path(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self._fs.rename(temp_path, self._path(name))

    def temporary(self) -> TemporaryFolder:
        return TemporaryFolder(self)


class TemporaryFolder:
    """A folder with a unique random name. This is the only kind of path that the library deletes."""

    def __init__(self, parent: Folder):
        name = uuid.uuid4().hex
        self.url = f"{parent.url}/{name}"
        self._fs = parent._fs
        self._own_path = parent._path(name)

    def remove(self) -> None:
        self._fs.delete(self._own_path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._own_path)


def write_parquet(
    df: DataFrame,
    url: str,
    metrics: Mapping[str, Column] | None = None,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> dict[str, Any]:
    """Write `df` to a new Parquet folder and return the row count (`rows`) and `metrics`, computed in the same pass.

    Metrics are observed in the write stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in (metrics or {}).items()]
    writer = df.observe(observation, expr("count(1) AS rows"), *aggregates).write
    codec = df.sparkSession.conf.get(_CODEC_SETTING, _DEFAULT_CODEC)
    writer.option("compression", codec).options(**options or {}).partitionBy(
        *partition_by
    ).parquet(url)
    return observation.get
