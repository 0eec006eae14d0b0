"""Parquet tables with atomic multi-table commits.

Spark cannot replace part of a Parquet table atomically, so a job writes only to new directories and then publishes
a versioned JSON manifest listing each table's directories. Target tables, the registry and the log are therefore
updated together, and a job that stops before committing leaves them unchanged.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from finsheet.session import new_shared_path, no_rows, shared_folder
from finsheet.sources.files import Folder, ScratchFolder

_PARTITION_COLUMN = "_part"
_UNPARTITIONED = "all"
_CHANGE_NO, _REMOVED = "_change_no", "_removed"
# Directories become visible only through a commit, so _SUCCESS markers are unnecessary.
_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Snapshot:
    """A view of the tables as of one commit. ``marks`` holds small counters, such as a table's last surrogate key."""

    def __init__(self, spark: SparkSession, folder: Folder, version: int):
        self.spark = spark
        self.version = version
        self._folder = folder
        manifest = (
            json.loads(folder.read_text(_commit_path(version))) if version else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.marks: dict[str, int] = manifest.get("marks", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def schema(self, table: str) -> StructType:
        if table not in self:
            raise LookupError(f"no table {table!r} in {self._folder.path}")
        return StructType.fromJson(self._tables[table]["schema"])

    def partitions(self, table: str) -> dict[str, list[str]]:
        """Return the table's data directories, keyed by partition label."""
        return self._tables[table]["partitions"] if table in self else {}

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions with the given labels."""
        partition_dirs = self.partitions(table)
        labels = list(partition_dirs if partitions is None else partitions)
        paths = [
            f"{self._folder.path}/{data_dir}"
            for label in labels
            for data_dir in partition_dirs.get(label, ())
        ]
        schema = self.schema(table)
        df = (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else no_rows(self.spark, schema)
        )
        if "key" not in self._tables[table]:
            return df
        if any(len(partition_dirs.get(label, ())) > 1 for label in labels):
            window_spec = f"PARTITION BY {', '.join(self._tables[table]['key'])} ORDER BY {_CHANGE_NO} DESC"
            df = df.selectExpr(
                "*", f"row_number() OVER ({window_spec}) AS _age"
            ).filter("_age = 1")
        return df.filter(f"{_REMOVED} IS NOT TRUE").drop(_CHANGE_NO, _REMOVED, "_age")

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name, for use with ``spark.sql``."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table)


class Transaction(Snapshot):
    """A set of changes committed atomically. Reads see the transaction's own writes."""

    def __init__(
        self, spark: SparkSession, folder: Folder, version: int, staging: ScratchFolder
    ):
        super().__init__(spark, folder, version)
        self.now = self.clock()
        self._staging = staging
        self._held: list[DataFrame] = []
        self._opened_as = self._describe()

    @staticmethod
    def clock() -> datetime:
        """Return the current UTC time. ``now`` captures it at transaction start as the load timestamp for all rows."""
        return datetime.now(timezone.utc).replace(tzinfo=None)

    def stage(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize an intermediate result that is needed only until the transaction ends."""
        path = self._staging.new_path()
        rows.write.options(**_NO_SUCCESS_FILE_OPTIONS).parquet(
            path, partitionBy=partition_by
        )
        return self.spark.read.schema(rows.schema).parquet(path)

    def hold(self, rows: DataFrame) -> DataFrame:
        """Persist an intermediate result to executor disk until the transaction ends.

        Unlike ``stage``, this preserves partitioning and sort order. Spark recomputes the partitions of a lost executor.
        """
        self._held.append(rows.persist(StorageLevel.DISK_ONLY))
        return rows

    def release(self) -> None:
        """Unpersist all DataFrames persisted by ``hold``."""
        while self._held:
            self._held.pop().unpersist()

    def declare(self, table: str, schema: StructType) -> None:
        """Create an empty table, or evolve its schema by adding missing columns, which are null in existing rows."""
        fields_by_name = (
            {field.name.lower(): field for field in self.schema(table)}
            if table in self
            else {}
        )
        for field in schema.toNullable():
            existing_type = fields_by_name.setdefault(
                field.name.lower(), field
            ).dataType
            if existing_type != field.dataType:
                raise TypeError(
                    f"{table}.{field.name} is {existing_type.simpleString()}, not {field.dataType.simpleString()}"
                )
        merged_schema = StructType(list(fields_by_name.values()))
        self._tables.setdefault(table, {"partitions": {}})[
            "schema"
        ] = merged_schema.jsonValue()

    def drop(self, table: str) -> None:
        """Drop a table from the next commit. Its files are retained for readers of earlier snapshots."""
        self._tables.pop(table, None)

    def save(
        self,
        table: str,
        rows: DataFrame,
        partition: str | None = None,
        replacing: Iterable[str] = (),
        sort_by: Sequence[str] = (),
        options: Mapping[str, object] | None = None,
    ) -> str:
        """Append rows to a table, dropping the existing partitions in ``replacing``. Return the output path.

        ``partition`` is a SQL expression for a row's partition label, which may contain letters, digits, ``_`` and ``-``.
        """
        self.declare(table, rows.schema)
        self._tables[table]["layout"] = {
            "partition": partition,
            "sort_by": list(sort_by),
            "options": options,
        }
        output_dir = f"tables/{table}/{uuid.uuid4().hex}"
        path = f"{self._folder.path}/{output_dir}"
        if partition is None:
            rows.write.options(**_NO_SUCCESS_FILE_OPTIONS, **options or {}).parquet(
                path
            )
            new_dirs = {_UNPARTITIONED: output_dir}
        else:
            # Rebalance to limit the files per partition and split large partitions across tasks.
            labelled_df = rows.selectExpr(
                "*", f"{partition} AS {_PARTITION_COLUMN}"
            ).hint("rebalance", _PARTITION_COLUMN)
            writer = labelled_df.sortWithinPartitions(
                _PARTITION_COLUMN, *sort_by
            ).write.options(**_NO_SUCCESS_FILE_OPTIONS, **options or {})
            writer.parquet(path, partitionBy=_PARTITION_COLUMN)
            written_dirs = [
                name
                for name in self._folder.children(output_dir)
                if name.startswith(f"{_PARTITION_COLUMN}=")
            ]
            new_dirs = {
                name.removeprefix(f"{_PARTITION_COLUMN}="): f"{output_dir}/{name}"
                for name in written_dirs
            }
        partition_dirs = self.partitions(table)
        for label in list(replacing):
            partition_dirs.pop(label, None)
        for label, name in new_dirs.items():
            partition_dirs.setdefault(label, []).append(name)
        return path

    def write(
        self,
        table: str,
        rows: DataFrame,
        partition: str | None = None,
        replacing: Iterable[str] = (),
    ) -> DataFrame:
        """Write the rows with ``save`` and return a DataFrame backed by the new files."""
        return (
            self.spark.read.schema(rows.schema)
            .parquet(self.save(table, rows, partition, replacing))
            .drop(_PARTITION_COLUMN)
        )

    def overwrite(
        self, table: str, rows: DataFrame, partition: str | None = None
    ) -> DataFrame:
        return self.write(table, rows, partition, replacing=self.partitions(table))

    def merge(
        self,
        table: str,
        changes_df: DataFrame,
        partition: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``changes_df`` with ``merge_fn(existing_df, changes_df)``."""
        affected_partitions = (
            collect_partition_labels(changes_df, partition) if table in self else []
        )
        existing_df = (
            self.read(table, affected_partitions)
            if table in self
            else no_rows(self.spark, changes_df.schema)
        )
        self.save(
            table,
            merge_fn(existing_df, changes_df),
            partition,
            replacing=affected_partitions,
        )

    def upsert(
        self,
        table: str,
        changes_df: DataFrame,
        key: list[str],
        partition: str,
        removed: str = "false",
    ) -> None:
        """Upsert rows by ``key``, deleting those where the column named by ``removed`` is true.

        Uses merge-on-read: changes are appended, reads select the latest row per key, and ``compact`` merges the files.
        The partition must be determined by the key.
        """
        change_no = self.marks[f"changes:{table}"] = (
            self.marks.get(f"changes:{table}", 0) + 1
        )
        versioned_df = changes_df.selectExpr(
            "*", f"{change_no}L AS {_CHANGE_NO}", f"{removed} AS {_REMOVED}"
        )
        self.save(table, versioned_df.drop(removed), partition)
        self._tables[table]["key"] = key

    def compact(self, table: str, max_dirs: int) -> None:
        """Compact partitions that appends have fragmented across more than ``max_dirs`` directories."""
        if fragmented := [
            label
            for label, dirs in self.partitions(table).items()
            if len(dirs) > max_dirs
        ]:
            self.save(
                table,
                self.read(table, fragmented),
                replacing=fragmented,
                **self._tables[table]["layout"],
            )

    def commit(self) -> None:
        if self._describe() != self._opened_as:
            self._folder.publish(
                _commit_path(self.version + 1), self._describe().encode()
            )

    def _describe(self) -> str:
        return json.dumps({"tables": self._tables, "marks": self.marks}, sort_keys=True)


class Warehouse:
    """A directory of tables with one writer at a time. ``path`` defaults to a new location in the shared directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, path or new_shared_path(spark, "warehouse"))
        self.path = self._folder.path

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self._folder, self._latest_version())

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success. Raises ``FileExistsError`` if another writer committed first."""
        staging = ScratchFolder(self.spark, shared_folder(self.spark))
        transaction = Transaction(
            self.spark, self._folder, self._latest_version(), staging
        )
        try:
            yield transaction
            transaction.commit()
        finally:
            staging.discard()
            transaction.release()

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the latest snapshot. They are safe to delete once no job or reader is running."""
        snapshot = self.snapshot()
        unused_dirs = []
        for table in self._folder.children("tables"):
            used_dirs = {
                data_dir
                for dirs in snapshot.partitions(table).values()
                for data_dir in dirs
            }
            for output_dir in (
                f"tables/{table}/{name}"
                for name in self._folder.children(f"tables/{table}")
            ):
                partition_dirs = [
                    f"{output_dir}/{name}"
                    for name in self._folder.children(output_dir)
                    if name.startswith(_PARTITION_COLUMN)
                ]
                unused_dirs += [
                    f"{self.path}/{data_dir}"
                    for data_dir in partition_dirs or [output_dir]
                    if data_dir not in used_dirs
                ]
        return unused_dirs

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous from 1, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


def collect_partition_labels(rows: DataFrame, partition: str) -> list[str]:
    """Collect the distinct partition labels to the driver. Safe because every scheme has bounded cardinality."""
    return [
        row[0] for row in rows.selectExpr(f"string({partition})").distinct().collect()
    ]


def _commit_path(version: int) -> str:
    return f"commits/{version:012d}.json"
