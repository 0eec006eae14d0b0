"""Spark session setup, shared scratch storage, and concurrent Spark actions."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from finsheet.sources.files import Folder, total_bytes

T = TypeVar("T")

Stage = Callable[..., DataFrame]
"""A function that writes a DataFrame to shared storage and reads it back, such as ``materialize``."""

MAX_CONCURRENT_ACTIONS = 8
TINY_BYTES, TINY_FILES = 2**20, 32
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 64

# Performance tuning only; job results do not depend on these settings.
SESSION_SETTINGS = {
    # Sheet rows compress well and are expensive to parse, so even a small shuffle benefits from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which codegen would otherwise produce for wide feeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Tables are read as lists of directories; up to this many, listing on the driver is faster than running a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Twenty tables run near-identical plans; let them share compiled code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_file_open_lock = threading.Lock()
_ship_library_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def session_builder(app_name: str = "finsheet") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The master and resources come from spark-submit."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="finsheet-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/finsheet/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read it back, so the result is cheap to reuse and survives executor loss."""
    path = new_shared_path(rows.sparkSession, "scratch")
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily enable concurrent file writers, so tasks can write ``folders`` output partitions without sorting.

    Tasks then buffer compressed pages instead of whole rows. At ``MAX_OPEN_FILES``, Spark sorts the remaining rows.
    """
    with _file_open_lock:
        previous_value = spark.conf.get(OPEN_FILES_SETTING)
        spark.conf.set(OPEN_FILES_SETTING, min(folders + 1, MAX_OPEN_FILES))
        try:
            yield
        finally:
            spark.conf.set(OPEN_FILES_SETTING, previous_value)


def fits_single_task(df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame is small enough that a single task is faster than a shuffle."""
    files = df.inputFiles()
    return (
        len(files) <= TINY_FILES and total_bytes(df.sparkSession, files) <= TINY_BYTES
    )


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it need not be installed on them."""
    with _ship_library_lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            _add_sources(archive, resources.files("finsheet"), "finsheet")
        folder = Folder(spark, new_shared_path(spark, "library"))
        zip_name = f"finsheet-{uuid.uuid4().hex}.zip"
        folder.publish(zip_name, buffer.getvalue())
        spark.sparkContext.addPyFile(folder.uri(zip_name))
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def _add_sources(archive: zipfile.ZipFile, package: Traversable, prefix: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty and can prune from joins and unions."""
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_columns).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
