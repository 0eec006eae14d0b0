"""Shared job context: the input directory, warehouse and configuration."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from finsheet.config import Config, ConfigError, Feed
from finsheet.functions.sql import is_in, literal, literal_array
from finsheet.operators.load_log import SHEET_KEY
from finsheet.operators.lookup import enable_skew_join
from finsheet.plans.archive import Archive
from finsheet.plans.loader import REFUSED_BATCHES, load_new_batches
from finsheet.plans.tables import prune_partitions
from finsheet.plans.uploads import ARCHIVED_FILES, uploaded_sheet_rows
from finsheet.plans.writer import restart_keys
from finsheet.session import run_concurrently, no_rows, union_all
from finsheet.sources.files import Folder
from finsheet.sources.inputs import SCHEMAS, read_config, read_input
from finsheet.sources.landing import Landing, LandingFolder
from finsheet.sources.partitions import company_group
from finsheet.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    collect_partition_labels,
)

PURGED_BATCHES = "purged_batches"

_CONTROL_KEYS = {"batch_registry": ["batch_id"], "batch_sheets": SHEET_KEY}


class Workspace:
    """Job context built from the settings that all jobs and reports accept as keyword arguments.

    - ``warehouse_dir``: where tables are written. If omitted, each run gets a new directory in the shared folder.
      If set, jobs resume from the stored state and reports read the loaded tables.
    - ``config``: overrides the configuration tables in ``source_dir``.
    - ``landing``: a folder of workbooks to use instead of the ``landing_files`` table.
    - ``companies``: restricts star schema reports to these company IDs.

    The input directory is never written to, but may keep receiving new data. Registrations, status changes, purges
    and log entries stored in the warehouse are merged with it on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        warehouse_dir: str | None = None,
        config: Config | None = None,
        landing: LandingFolder | None = None,
        companies: Sequence[int] = (),
    ):
        self.spark = spark
        self.source_dir = str(source_dir).rstrip("/")
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.landing_folder = landing
        self._source = Folder(spark, self.source_dir)
        self._config = config
        self._companies = companies

    @cached_property
    def config(self) -> Config:
        return self._config or read_config(self.spark, self.source_dir)

    @cached_property
    def landing(self) -> Landing:
        folder = self.landing_folder
        return Landing(
            folder.sightings(self.spark) if folder else self.input("landing_files"),
            folder,
        )

    def with_config(self, config: Config) -> Workspace:
        """Return a workspace with the same input and warehouse but a different configuration."""
        return Workspace(
            self.spark,
            self.source_dir,
            self.warehouse.path,
            config,
            self.landing_folder,
            self._companies,
        )

    def with_feed(self, feed: Feed) -> Workspace:
        """Return a workspace with the same input and warehouse, adding or replacing ``feed`` in its configuration."""
        return self.with_config(self.config.with_feed(feed))

    def input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.source_dir, name)

    def starting_state(self, name: str) -> DataFrame:
        """Read a control table from the input directory. A missing table, as in a new installation, reads as empty."""
        is_missing = self._source.exists(".") and not self._source.exists(
            f"{name}.parquet"
        )
        return (
            no_rows(self.spark, StructType.fromDDL(SCHEMAS[name]))
            if is_missing
            else self.input(name)
        )

    def control(self, name: str, snapshot: Snapshot | None = None) -> DataFrame:
        """Return the current ``batch_registry``, ``batch_sheets`` or ``load_log`` control table."""
        snapshot = snapshot or self.warehouse.snapshot()
        input_df = self.starting_state(name)
        if primary_key := _CONTROL_KEYS.get(name):
            for table_name, join_keys in (
                (PURGED_BATCHES, ["batch_id"]),
                (name, primary_key),
            ):
                input_df = (
                    input_df.join(snapshot.read(table_name), join_keys, "left_anti")
                    if table_name in snapshot
                    else input_df
                )
        return (
            input_df.unionByName(snapshot.read(name)) if name in snapshot else input_df
        )

    def sheet_rows(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return the rows of all archived workbooks, from both the input directory and later uploads."""
        snapshot = snapshot or self.warehouse.snapshot()
        input_df = self.starting_state("sheet_rows")
        return (
            input_df.unionByName(uploaded_sheet_rows(snapshot))
            if ARCHIVED_FILES in snapshot
            else input_df
        )

    def archive(self, snapshot: Snapshot | None = None) -> Archive:
        snapshot = snapshot or self.warehouse.snapshot()
        is_partitioned_by_feed = self._source.has_match("sheet_rows.parquet/feed=*")
        return Archive(
            self.config,
            self.control("batch_registry", snapshot),
            self.sheet_rows(snapshot),
            is_partitioned_by_feed,
        )

    def star(self, snapshot: Snapshot | None = None) -> StarSchema:
        snapshot = snapshot or self.warehouse.snapshot()
        return StarSchema(snapshot, self.archive(snapshot), self._companies)

    def load(self, feeds: Iterable[str] | None = None) -> Snapshot:
        """Incrementally load all non-failed batches of the given feeds into their target tables."""
        with self.warehouse.transaction() as tx:
            self.load_within(tx, feeds)
        return self.warehouse.snapshot()

    def catch_up(self, feeds: Iterable[str] | None = None) -> None:
        """Run ``load`` before a rollback or retry, without counting rejected batches as failures of that job."""
        with self.warehouse.transaction() as tx:
            rejected_count = tx.marks.get(REFUSED_BATCHES, 0)
            self.load_within(tx, feeds)
            tx.marks[REFUSED_BATCHES] = rejected_count

    def load_within(
        self,
        tx: Transaction,
        feeds: Iterable[str] | None = None,
        archive: Archive | None = None,
    ) -> None:
        """Run ``load`` inside an existing transaction. ``archive`` defaults to this workspace's archive."""
        selected_feeds = self.config.choose(feeds)
        archive = archive or self.archive(tx)
        for name in {feed.target_table for feed in selected_feeds}:
            tx.declare(name, archive.tables[name].schema())
            restart_keys(tx, archive.tables[name])
        load_new_batches(
            tx,
            replace(archive, batches=archive.not_failed(selected_feeds)),
            selected_feeds,
        )


@dataclass(frozen=True)
class StarSchema:
    """Star schema for reports. Tables are read from the warehouse if loaded, otherwise derived from the archive."""

    state: Snapshot
    archive: Archive
    companies: Sequence[int] = ()

    def table(
        self, name: str, date_range: tuple[date, date] | None = None
    ) -> DataFrame:
        """Read a table, optionally within an inclusive date range. Partitions are pruned by month and company."""
        if date_range and not self.archive.tables[name].date_column:
            raise ConfigError(f"{name} has no date column")
        if name in self.state:
            df = self.state.read(
                name,
                prune_partitions(self.state, name, self._company_groups(), date_range),
            )
        else:
            df = self.archive.table(name)
        if date_range:
            date_expr = f"date(`{self.archive.tables[name].date_column}`)"
            df = df.filter(
                f"{date_expr} >= {literal(date_range[0])} AND {date_expr} <= {literal(date_range[1])}"
            )
        return df.filter(is_in("company_id", self.companies)) if self.companies else df

    def tables(self, *names: str) -> list[DataFrame]:
        """Read several tables, building their query plans concurrently."""
        return run_concurrently(
            self.state.spark, [partial(self.table, name) for name in names]
        )

    def with_table_rows(self, report_df: DataFrame) -> DataFrame:
        """Add ``table_rows``, the company's row count in ``target_table``, to each report row."""
        names = list(self.archive.tables)
        join_keys = ["company_id", "target_table"]
        tables = zip(names, self.tables(*names))
        combined_df = union_all(
            df.selectExpr("company_id", f"{literal(name)} AS target_table")
            for name, df in tables
        )
        joined_df = report_df.join(
            enable_skew_join(combined_df.groupBy(*join_keys).count()), join_keys, "left"
        )
        return joined_df.selectExpr(
            *report_df.columns, "coalesce(count, 0) AS table_rows"
        )

    def _company_groups(self) -> list[str] | None:
        if not self.companies:
            return None
        company_ids_df = self.state.spark.sql(
            f"SELECT explode({literal_array(self.companies, 'bigint')}) AS company_id"
        )
        return collect_partition_labels(company_ids_df, company_group(self.state))
