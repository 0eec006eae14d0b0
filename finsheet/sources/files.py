"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on the Hadoop file system resolved from ``path``. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self, name: str) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._at(name)).toUri().toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._at(name))

    def has_match(self, pattern: str) -> bool:
        return bool(self._fs.globStatus(self._at(pattern)))

    def children(self, name: str) -> list[str]:
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._rename(temp_path, name)

    def publish_rows(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as a Parquet directory, with the same guarantees as ``publish``."""
        temp_dir = f"drafts/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{temp_dir}")
        self._fs.mkdirs(self._at(name).getParent())
        self._rename(self._at(temp_dir), name)

    def _rename(self, temp_path, name: str) -> None:
        if self.exists(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")


class ScratchFolder(Folder):
    """A uniquely named staging directory under ``parent``. The caller deletes it with ``discard``."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/finsheet/staging-{uuid.uuid4().hex}")

    def new_path(self) -> str:
        return f"{self.path}/{uuid.uuid4().hex}"

    def discard(self) -> None:
        self._fs.delete(self._hadoop_path(self.path), True)


def total_bytes(spark: SparkSession, uris: list[str]) -> int:
    """Return the total size of the files at ``uris``, given in the format of ``DataFrame.inputFiles``."""
    paths = [
        spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
        for uri in uris
    ]
    return sum(
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getLen()
        for path in paths
    )
