"""Archived workbooks and the rows and tables derived from them. Everything here is lazy and writes nothing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from finsheet.config import PERIOD_MODES, Config, ConfigError, Feed
from finsheet.functions.sql import is_in, literal, aliased_columns, with_sql_columns
from finsheet.operators.constraints import VIOLATIONS, constraint_checks
from finsheet.operators.lookup import with_hash_join_hint
from finsheet.operators.periods import (
    is_period_retained,
    collect_retained_periods,
    resolve_period_owners,
)
from finsheet.operators.sheets import (
    ORIGIN_COLUMNS,
    extract_body_rows,
    is_record,
    cast_fields,
    with_fields,
)
from finsheet.operators.validation import get_valid_batch_ids
from finsheet.plans.tables import Table, target_tables
from finsheet.session import Stage, union_all, unsorted_writes
from finsheet.transforms import Context, Transform, transform_of
from finsheet.transforms.registry import WARNING, TableLookup

LINE_NUMBER = "_line"
SHEET_LINE_COUNT = "_sheet_lines"

MAX_SEPARATE_SCANS = 3


@dataclass(frozen=True)
class Archive:
    """Registered batches, their sheet rows and the configuration used to read them."""

    config: Config
    batches: DataFrame
    sheet_rows: DataFrame
    is_stored_by_feed: bool = False

    @cached_property
    def tables(self) -> dict[str, Table]:
        return target_tables(self.config)

    def only(self, batches: DataFrame) -> Archive:
        """Filter the archive to the given batches before any of their rows are shuffled."""
        return replace(
            self,
            batches=batches,
            sheet_rows=self.sheet_rows.join(batches, "batch_id", "left_semi"),
        )

    def with_rows_of(self, batches: DataFrame, max_batches: int) -> Archive:
        """Filter the sheet rows to the given batches without a sort. ``max_batches`` is an upper bound on their count."""
        batch_ids = with_hash_join_hint(batches.select("batch_id"), max_batches)
        return replace(
            self, sheet_rows=self.sheet_rows.join(batch_ids, "batch_id", "left_semi")
        )

    def is_worth_sorting(self, feeds: Sequence[Feed]) -> bool:
        """Return whether to partition the sheet rows by feed first, so that many feeds don't each need a full scan."""
        return len(feeds) > MAX_SEPARATE_SCANS and not self.is_stored_by_feed

    def sorted_by_feed(self, feeds: Sequence[Feed], stage: Stage) -> Archive:
        """Return the archive with these feeds' sheet rows staged and partitioned by feed, if ``is_worth_sorting``."""
        if not self.is_worth_sorting(feeds):
            return self
        rows = self.sheet_rows.filter(is_in("feed", [feed.name for feed in feeds]))
        with unsorted_writes(rows.sparkSession, len(feeds)):
            return replace(
                self,
                sheet_rows=stage(rows, partition_by="feed"),
                is_stored_by_feed=True,
            )

    def read_as(self, target_feed: str, source_feed: str) -> Archive:
        """Relabel the workbooks archived for ``source_feed`` as ``target_feed``, which reads the same files."""

        def relabel_feed(df: DataFrame) -> DataFrame:
            return with_sql_columns(
                df.filter(f"feed = {literal(source_feed)}"), feed=literal(target_feed)
            )

        return replace(
            self,
            batches=relabel_feed(self.batches),
            sheet_rows=relabel_feed(self.sheet_rows),
        )

    def not_failed(self, feeds: Sequence[Feed]) -> DataFrame:
        return self.batches.filter(
            f"status != 'failed' AND {is_in('feed', [feed.name for feed in feeds])}"
        )

    def admitted(self, feeds: Sequence[Feed]) -> DataFrame:
        """Return the batches eligible for loading: not failed, and valid if they produce any rows.

        A sheet missing required headers produces no rows, so only feeds that read several sheets need validation.
        """
        multi_sheet_feeds = [
            feed
            for feed in feeds
            if feed.all_sheets or len(feed.sheets) > 1 or transform_of(feed).side_sheets
        ]
        if not multi_sheet_feeds:
            return self.not_failed(feeds)
        valid = self.not_failed(multi_sheet_feeds).join(
            get_valid_batch_ids(self.sheet_rows, multi_sheet_feeds),
            "batch_id",
            "left_semi",
        )
        single_sheet_feeds = [feed for feed in feeds if feed not in multi_sheet_feeds]
        return (
            valid.unionByName(self.not_failed(single_sheet_feeds))
            if single_sheet_feeds
            else valid
        )

    def bodies(self, feeds: Sequence[Feed]) -> DataFrame:
        """Return the raw body rows of all eligible batches of these feeds in a single pass over the archive."""
        return extract_body_rows(self.only(self.admitted(feeds)).sheet_rows, feeds)

    def records(self, feed: Feed) -> DataFrame:
        """Return the transform's input for each sheet with the required headers: raw cells, string fields and facts."""
        transform = transform_of(feed)
        facts = transform.facts(self.config) if transform.facts else None
        body_rows = extract_body_rows(self.sheet_rows, [feed], facts)
        if not transform.all_rows:
            body_rows = body_rows.filter(is_record([feed], self.config.blank_tokens))
        return with_fields(body_rows, feed, self.config.blank_tokens)

    def rows(self, feed: Feed, lookup: TableLookup | None = None) -> DataFrame:
        """Return the feed's typed rows for each sheet with the required headers, regardless of batch status.

        In addition to the origin and table columns, rows include ``LINE_NUMBER``, ``SHEET_LINE_COUNT``, a warning
        and the constraint check results.
        """
        return self.rows_from(self.lines(feed, lookup), feed)

    def lines(self, feed: Feed, lookup: TableLookup | None = None) -> DataFrame:
        """Return the feed's ``rows`` before casting: extracted from their sheets, transformed and numbered."""
        transform = transform_of(feed)
        sheet_rows = self.sheet_rows.filter(f"feed = {literal(feed.name)}")
        lookup = lookup or self.table
        rows = transform.apply(
            self.records(feed),
            Context(feed, self.config, self.batches, sheet_rows, lookup),
        )
        if missing_columns := {*ORIGIN_COLUMNS, *transform.adds} - set(rows.columns):
            raise ConfigError(
                f"the transform of {feed.name} must return the columns {sorted(missing_columns)}"
            )
        # Numbering between extraction and casting also splits the generated code into methods the JVM can compile.
        return _with_line_numbers(rows, transform)

    def line_columns(self, feed: Feed) -> set[str]:
        """Return the columns of ``lines`` that ``rows_from`` reads, excluding raw cells and transform helper columns."""
        return {
            *ORIGIN_COLUMNS,
            *self.tables[feed.target_table].columns,
            WARNING,
            LINE_NUMBER,
            SHEET_LINE_COUNT,
        }

    def rows_from(self, lines: DataFrame, feed: Feed) -> DataFrame:
        """Cast the ``lines`` of complete batches and apply constraint checks to produce their ``rows``."""
        rows = _conform_to_schema(
            cast_fields(lines, feed.fields),
            self.tables[feed.target_table],
            transform_of(feed),
        )
        return with_sql_columns(rows, **constraint_checks(feed))

    def yields(self, feed_name: str) -> DataFrame:
        """Return the rows of every eligible batch of a feed, including rows superseded by later batches."""
        feed = self.config.feed(feed_name)
        return self.rows(feed).join(self.admitted([feed]), "batch_id", "left_semi")

    def table(self, name: str) -> DataFrame:
        """Return a target table as if all eligible batches were loaded, without the surrogate key and load time."""
        table = self.tables[name]
        if table.load_mode not in ("replace", *PERIOD_MODES):
            raise ConfigError(
                f"{name}: a table with load mode {table.load_mode!r} must be loaded to be read"
            )
        # Union the feeds last: Spark 4.1 can lose track of a union's partitioning and then fail a join on it.
        rows = union_all(self._surviving_rows(feed, table) for feed in table.feeds)
        if not table.link:
            return rows
        return table.link.apply(rows, self.table, self.config).select(
            *rows.columns, *table.link.adds
        )

    def _surviving_rows(self, feed: Feed, table: Table) -> DataFrame:
        """Drop superseded rows in two passes: find each batch's periods, then keep its rows in the periods it owns."""
        rows = self.rows(feed)
        batch_aggs = aliased_columns(
            periods=f"collect_set({table.period})",
            undated_rows=f"count_if({table.period} IS NULL)",
            bad_rows=f"count({VIOLATIONS})",
            is_new="true",
        )
        batch_stats = (
            rows.groupBy("batch_id")
            .agg(*batch_aggs)
            .filter("size(periods) > 0 AND bad_rows = 0")
        )
        owners = resolve_period_owners(
            batch_stats.join(self.admitted([feed]), "batch_id"),
            by_range=table.load_mode == "range",
        )
        if table.load_mode == "replace":
            retained_periods = owners.selectExpr(
                "batch_id", "company_id", "array(period) AS kept"
            )
        else:
            retained_periods = collect_retained_periods(owners)
        # Take company_id from the registry so both passes need the same columns and share one shuffle.
        retained_rows = (
            rows.drop("company_id")
            .join(retained_periods, "batch_id")
            .filter(is_period_retained(table.period))
        )
        return retained_rows.select(*ORIGIN_COLUMNS, *table.columns)


def _with_line_numbers(rows: DataFrame, transform: Transform) -> DataFrame:
    window_spec = (
        f"PARTITION BY batch_id, sheet_idx ORDER BY {', '.join(transform.row_order)}"
    )
    return rows.selectExpr(
        "*",
        f"row_number() OVER ({window_spec}) AS {LINE_NUMBER}",
        f"count(*) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS {SHEET_LINE_COUNT}",
    )


def _conform_to_schema(
    rows: DataFrame, table: Table, transform: Transform
) -> DataFrame:
    """Select the table's columns, cast to their declared types. Columns populated only by other feeds are null."""
    column_exprs = {name: f"`{name}`" for name in rows.columns}
    column_exprs.update(
        {name: f"coalesce(`{name}`, 0)" for name in transform.zero_if_missing}
    )
    if transform.numbered:
        column_exprs[transform.numbered] = LINE_NUMBER
    schema = {**table.columns, WARNING: "string"}
    cast_exprs = [
        f"try_cast({column_exprs.get(name, 'NULL')} AS {dtype}) AS `{name}`"
        for name, dtype in schema.items()
    ]
    return rows.selectExpr(*ORIGIN_COLUMNS, *cast_exprs, LINE_NUMBER, SHEET_LINE_COUNT)
