"""Target table definitions derived from the configuration and transforms."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from graphlib import CycleError, TopologicalSorter

from pyspark.sql.types import StructType

from finsheet.config import PERIOD_MODES, Config, ConfigError, Feed
from finsheet.operators.periods import period_expr
from finsheet.sources.partitions import company_group, company_group_and_month, month_of
from finsheet.sources.warehouse import Snapshot
from finsheet.transforms import Link, link_of, transform_of

# A table's date column defaults to the first of these that it contains, unless its feed specifies one.
DATE_COLUMNS = (
    "posting_date",
    "snapshot_date",
    "month",
    "reporting_date",
    "invoice_date",
)

KEY_COLUMNS = {"row_key": "bigint", "company_id": "bigint"}
LINEAGE_COLUMNS = {
    "feed": "string",
    "batch_id": "bigint",
    "sheet_idx": "int",
    "sheet_name": "string",
    "row_no": "int",
    "source_file": "string",
    "loaded_at": "timestamp_ntz",
}
UPSERT_COLUMNS = {
    "written_at": "timestamp_ntz",
    "first_written_at": "timestamp_ntz",
    "first_batch_id": "bigint",
    "write_count": "bigint",
}
RESERVED_COLUMNS = {
    *KEY_COLUMNS,
    *LINEAGE_COLUMNS,
    *UPSERT_COLUMNS,
    "cells",
    "positions",
    "kept",
}


@dataclass(frozen=True)
class Table:
    """A target table. ``columns`` holds the names and Spark types of its feeds' mapped and derived columns."""

    name: str
    feeds: tuple[Feed, ...]
    columns: Mapping[str, str]
    load_mode: str
    date_column: str | None
    upsert_key: tuple[str, ...]
    link: Link | None

    @property
    def period(self) -> str:
        return period_expr(self.load_mode, self.date_column)

    @property
    def claims_periods(self) -> bool:
        return self.load_mode in ("replace", *PERIOD_MODES)

    @property
    def surrogate_key(self) -> str:
        return self.feeds[0].surrogate_key

    @property
    def delete_condition(self) -> str | None:
        return self.feeds[0].delete_condition

    @property
    def looks_up(self) -> set[str]:
        return {name for feed in self.feeds for name in transform_of(feed).looks_up}

    @property
    def depends_on(self) -> set[str]:
        return self.looks_up.union(self.link.looks_up if self.link else ())

    @property
    def loaded_name(self) -> str:
        """Name of the table that batches are loaded into. Linked tables keep an unlinked copy to allow relinking."""
        return f"{self.name}_as_loaded" if self.link else self.name

    def partition(self, state: Snapshot, date_expr: str | None = None) -> str:
        """Return the SQL expression for a row's partition label. ``date_expr`` overrides the table's date column."""
        if not self.date_column:
            return company_group(state)
        return company_group_and_month(
            state, date_expr or f"date(`{self.date_column}`)"
        )

    def stored_columns(self, linked: bool = True) -> dict[str, str]:
        link_columns = self.link.adds if self.link and linked else {}
        audit_columns = {
            "upsert": UPSERT_COLUMNS,
            "condition": {"written_at": "timestamp_ntz"},
        }.get(self.load_mode, {})
        return {
            **KEY_COLUMNS,
            **self.columns,
            **link_columns,
            **LINEAGE_COLUMNS,
            **audit_columns,
        }

    def schema(self) -> StructType:
        return StructType.fromDDL(
            ", ".join(
                f"`{name}` {data_type}"
                for name, data_type in self.stored_columns().items()
            )
        )

    def definition(self) -> str:
        """Return the table's CREATE TABLE statement."""
        columns_ddl = ",\n".join(
            f"  {name} {data_type.upper()}"
            for name, data_type in self.stored_columns().items()
        )
        return (
            f"CREATE TABLE IF NOT EXISTS {self.name} (\n{columns_ddl}\n) USING parquet"
        )


def prune_partitions(
    state: Snapshot,
    table_name: str,
    company_groups: Collection[str] | None,
    date_range: tuple[date, date] | None = None,
) -> list[str]:
    """Return the labels of the table partitions that may contain rows for the given company groups and date range."""

    def matches_filters(group: str, _: str, month: str) -> bool:
        return (company_groups is None or group in company_groups) and (
            not date_range
            or month_of(date_range[0]) <= month <= month_of(date_range[1])
        )

    return [
        label
        for label in state.partitions(table_name)
        if matches_filters(*label.partition("-"))
    ]


def target_tables(config: Config) -> dict[str, Table]:
    """Return all target tables by name. Raise ``ConfigError`` if feeds conflict with each other or their transforms."""
    table_names = dict.fromkeys(feed.target_table for feed in config.feeds)
    tables = {
        name: _table(name, [feed for feed in config.feeds if feed.target_table == name])
        for name in table_names
    }
    for table in tables.values():
        missing_tables = table.depends_on - set(tables)
        if missing_tables:
            raise ConfigError(
                f"{table.name} looks up tables that no feed loads: {sorted(missing_tables)}"
            )
    return tables


def get_required_feeds(config: Config, table_name: str) -> list[str]:
    """Return the names of the feeds that load a table and its transitive dependencies."""
    tables, required_tables = target_tables(config), [table_name]
    for name in required_tables:
        required_tables += sorted(tables[name].depends_on - set(required_tables))
    return [feed.name for name in required_tables for feed in tables[name].feeds]


def group_in_dependency_order(tables: Iterable[Table]) -> Iterator[list[Table]]:
    """Yield groups of tables in topological order, so each table follows the lookup tables its transforms read."""
    tables_by_name = {table.name: table for table in tables}
    sorter = TopologicalSorter(
        {
            name: table.looks_up & set(tables_by_name)
            for name, table in tables_by_name.items()
        }
    )
    try:
        sorter.prepare()
    except CycleError as error:
        raise ConfigError(
            f"transforms look each other up in a circle: {error.args[1]}"
        ) from error
    while ready := sorter.get_ready():
        yield [tables_by_name[name] for name in ready]
        sorter.done(*ready)


def _table(name: str, feeds: list[Feed]) -> Table:
    first_feed = feeds[0]
    for setting in (
        "load_mode",
        "date_column",
        "upsert_key",
        "delete_condition",
        "surrogate_key",
    ):
        if len({getattr(feed, setting) for feed in feeds}) > 1:
            raise ConfigError(
                f"{name}: its feeds must agree on {setting.replace('_', ' ')}"
            )
    mapped_columns = [
        (field.target_column, field.column_type)
        for feed in feeds
        for field in feed.fields
    ]
    derived_columns = [
        column
        for feed in feeds
        for column in transform_of(feed).derived_columns.items()
    ]
    columns = {}
    for column, data_type in mapped_columns + derived_columns:
        columns.setdefault(column, data_type)
    if reserved_names := {column.lower() for column in columns} & RESERVED_COLUMNS:
        raise ConfigError(
            f"{name}: the column names {sorted(reserved_names)} are reserved"
        )
    if missing_columns := {*first_feed.upsert_key, first_feed.date_column} - {
        *columns,
        None,
    }:
        raise ConfigError(f"{name}: has no columns {sorted(missing_columns)}")
    date_column = None
    if first_feed.load_mode in (*PERIOD_MODES, "condition", "append"):
        date_column = first_feed.date_column or next(
            (column for column in DATE_COLUMNS if column in columns), None
        )
    if first_feed.needs_dates and not date_column:
        raise ConfigError(
            f"{name}: load mode {first_feed.load_mode!r} needs a date column"
        )
    if date_column and columns[date_column] not in ("date", "timestamp_ntz"):
        raise ConfigError(
            f"{name}: its date column {date_column} must be a date or timestamp"
        )
    return Table(
        name,
        tuple(feeds),
        columns,
        first_feed.load_mode,
        date_column,
        first_feed.upsert_key,
        link_of(name),
    )
