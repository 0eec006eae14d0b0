"""Read workbook versions from a landing directory or table and match them to feeds by file name."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from finsheet.config import Feed
from finsheet.functions.sql import literal, aliased_columns, with_sql_columns
from finsheet.session import Stage, materialize, ship_library, union_all

FILE_VERSION_KEY = ["file_path", "modified_at"]
LANDING_FILE_SCHEMA = (
    "file_path string, company_id bigint, modified_at timestamp_ntz, listed_size bigint"
)

FILE_NAME = "substring_index(file_path, '/', -1)"

# Ignore Excel lock files and hidden files.
IS_IGNORED = f"(startswith({FILE_NAME}, '~$') OR startswith({FILE_NAME}, '.'))"

COMPANY_PATH_PATTERN = r"/c([0-9]+)/"

_ENTRY_SCHEMA = (
    "file_path string, modified_at timestamp_ntz, listed_size bigint, is_file boolean"
)


@dataclass(frozen=True)
class LandingFolder:
    """A workbook or directory tree of workbooks, at a path mounted on all executors or a URI supported by pyarrow.

    Files are listed and read on the executors, because Spark's built-in listing is held on the driver and skips empty
    files and names starting with ``_``. ``company`` is either the company ID for all files, or a regex whose first
    group extracts the ID from the file path. A path without an ID fails the job, unless the file is ignored.
    """

    path: str
    company: int | str = COMPANY_PATH_PATTERN

    def sightings(self, spark: SparkSession, stage: Stage = materialize) -> DataFrame:
        """List all current files as ``LANDING_FILE_SCHEMA`` rows. Directories at the same depth are listed in parallel."""
        filesystem, root = self._open()

        def list_directories(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for path in (
                path for batch in batches for path in batch["file_path"].to_pylist()
            ):
                path_info = filesystem.get_file_info(path)
                entries = (
                    [path_info]
                    if path_info.is_file
                    else filesystem.get_file_info(fs.FileSelector(path))
                )
                if entries := [
                    entry
                    for entry in entries
                    if entry.type in (fs.FileType.File, fs.FileType.Directory)
                ]:
                    yield pa.RecordBatch.from_pylist(
                        [_entry_to_dict(entry) for entry in entries]
                    )

        ship_library(spark)
        level_dfs = []
        directories_df = spark.range(1).selectExpr(f"{literal(root)} AS file_path")
        while not directories_df.isEmpty():
            level_dfs.append(
                stage(
                    _repartition_paths(directories_df).mapInArrow(
                        list_directories, _ENTRY_SCHEMA
                    )
                )
            )
            directories_df = level_dfs[-1].filter("NOT is_file")
        files_df = union_all(level_dfs).filter("is_file")
        return files_df.selectExpr(
            "file_path",
            f"{self._company_id()} AS company_id",
            "modified_at",
            "listed_size",
        )

    def contents(self, versions_df: DataFrame) -> DataFrame:
        """Read ``file_bytes`` for the given versions, skipping any overwritten or deleted since they were listed."""
        filesystem, _ = self._open()

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for version in (
                version for batch in batches for version in batch.to_pylist()
            ):
                try:
                    with filesystem.open_input_file(version["file_path"]) as file:
                        content = file.read()
                except FileNotFoundError:
                    continue
                if (
                    version.items()
                    <= _entry_to_dict(
                        filesystem.get_file_info(version["file_path"])
                    ).items()
                ):
                    yield pa.RecordBatch.from_pylist(
                        [version | {"file_bytes": content}]
                    )

        ship_library(versions_df.sparkSession)
        version_keys_df = _repartition_paths(
            versions_df.select(*FILE_VERSION_KEY)
        ).distinct()
        return version_keys_df.mapInArrow(
            read_files, "file_path string, modified_at timestamp_ntz, file_bytes binary"
        )

    def _open(self) -> tuple[fs.FileSystem, str]:
        if re.match(r"\w+:/", str(self.path)):
            return fs.FileSystem.from_uri(self.path)
        return fs.LocalFileSystem(), os.path.abspath(self.path)

    def _company_id(self) -> str:
        if isinstance(self.company, int):
            return f"{self.company}L"
        id_expr = (
            f"try_cast(regexp_extract(file_path, {literal(self.company)}, 1) AS bigint)"
        )
        return f"coalesce({id_expr}, if({IS_IGNORED}, NULL, raise_error('no company id in the path ' || file_path)))"


def _entry_to_dict(entry: fs.FileInfo) -> dict:
    modified_at = datetime(1970, 1, 1) + timedelta(
        microseconds=(entry.mtime_ns or 0) // 1000
    )
    return dict(
        file_path=entry.path,
        modified_at=modified_at,
        listed_size=entry.size or 0,
        is_file=entry.is_file,
    )


def _repartition_paths(paths_df: DataFrame) -> DataFrame:
    """Repartition explicitly so AQE doesn't coalesce the paths into one task: they are small but costly to process."""
    return paths_df.repartition(
        paths_df.sparkSession.sparkContext.defaultParallelism, "file_path"
    )


@dataclass(frozen=True)
class Landing:
    """Landing file records: either ``landing_files`` rows, which include file contents, or a ``folder`` listing."""

    sightings: DataFrame
    folder: LandingFolder | None = None

    def versions(self) -> DataFrame:
        """Return distinct versions as ``LANDING_FILE_SCHEMA`` rows without reading contents. Size is -1 for a table source."""
        size_expr = "listed_size" if self.folder else "-1L AS listed_size"
        return self.sightings.selectExpr(
            "file_path", "company_id", "modified_at", size_expr
        ).distinct()

    def newest_versions(self) -> DataFrame:
        latest_agg = aliased_columns(
            newest="max(struct(modified_at, company_id, listed_size))"
        )
        return (
            self.versions()
            .groupBy("file_path")
            .agg(*latest_agg)
            .select("file_path", "newest.*")
        )

    def sizes(self) -> DataFrame:
        """Return distinct file versions with their ``size_bytes``."""
        size_expr = "listed_size" if self.folder else "bigint(length(file_bytes))"
        return self.sightings.selectExpr(
            *FILE_VERSION_KEY, "company_id", f"{size_expr} AS size_bytes"
        ).distinct()

    def files(self) -> DataFrame:
        """Return distinct file versions with their ``file_bytes``, excluding ignored files."""
        versions_df = self.sightings.filter(f"NOT {IS_IGNORED}").dropDuplicates(
            FILE_VERSION_KEY
        )
        return (self.with_bytes(versions_df) if self.folder else versions_df).select(
            *FILE_VERSION_KEY, "company_id", "file_bytes"
        )

    def with_hashes(self, files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
        """Add ``file_md5`` to the versions matching ``feeds``. Contents are hashed on read and never shuffled.

        Versions overwritten or deleted since they were listed are dropped.
        """
        matched_df = self._contents(files_df).filter(
            f"size({matching_feeds(feeds)}) > 0"
        )
        return files_df.join(
            matched_df.selectExpr(
                *FILE_VERSION_KEY, "md5(file_bytes) AS file_md5"
            ).distinct(),
            FILE_VERSION_KEY,
        )

    def with_bytes(self, files_df: DataFrame) -> DataFrame:
        """Join deduplicated ``file_bytes`` onto the given versions. Fails if a version no longer exists.

        Table records are selected with a semi join on a hash of the version key. Deduplication then gets its own shuffle
        with partial aggregation before it, so a version's duplicates need not all be gathered in one task.
        """
        contents_df = self._contents(files_df)
        version_hash = f"xxhash64({', '.join(FILE_VERSION_KEY)}) AS version_hash"
        if not self.folder:
            contents_df = contents_df.selectExpr("*", version_hash).join(
                files_df.selectExpr(version_hash), "version_hash", "semi"
            )
            contents_df = contents_df.drop("version_hash").dropDuplicates(
                FILE_VERSION_KEY
            )
        error_expr = "raise_error(file_path || ' changed while it was being read; run the job again')"
        return with_sql_columns(
            files_df.join(contents_df, FILE_VERSION_KEY, "left"),
            file_bytes=f"coalesce(file_bytes, {error_expr})",
        )

    def _contents(self, files_df: DataFrame) -> DataFrame:
        """Return the contents of at least the given versions.

        For a table source, their ``modified_at`` range is pushed down to the scan, and empty input skips the scan.
        """
        if self.folder:
            return self.folder.contents(files_df)
        min_ts, max_ts = map(
            literal, files_df.selectExpr("min(modified_at)", "max(modified_at)").first()
        )
        return self.sightings.filter(
            f"modified_at >= {min_ts} AND modified_at <= {max_ts}"
        ).select(*FILE_VERSION_KEY, "file_bytes")


def matching_feeds(feeds: Sequence[Feed]) -> str:
    """Build a SQL array of the names of feeds whose pattern fully matches the file name in ``file_path``, ignoring case."""
    match_exprs = []
    for feed in feeds:
        pattern = (
            r"(?s)\A"
            + ".*".join(map(re.escape, feed.file_pattern.lower().split("*")))
            + r"\z"
        )
        match_exprs.append(
            f"if(lower({FILE_NAME}) RLIKE {literal(pattern)}, {literal(feed.name)}, NULL)"
        )
    return f"filter(array({', '.join(match_exprs)}), name -> name IS NOT NULL AND NOT {IS_IGNORED})"


def explode_by_feed(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per file and matching feed."""
    return files_df.selectExpr("*", f"explode({matching_feeds(feeds)}) AS feed")
