"""Inspect and validate landing files and archived workbooks without loading them."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from finsheet.config import Feed
from finsheet.functions.cells import trim_cells
from finsheet.functions.sql import case_when, literal, literal_map, aliased_columns
from finsheet.operators.ordered import before_each_row
from finsheet.operators.periods import OWNER_KEY
from finsheet.operators.sheets import feed_setting, filter_header_rows
from finsheet.operators.validation import check_batches, build_sheet_catalog
from finsheet.plans.archive import LINE_NUMBER, SHEET_LINE_COUNT, Archive
from finsheet.plans.uploads import filter_readable_rows, with_read_errors
from finsheet.plans.workspace import Workspace
from finsheet.session import materialize, new_shared_path
from finsheet.sources.landing import IS_IGNORED, matching_feeds, explode_by_feed
from finsheet.sources.workbooks import decode

log = logging.getLogger(__name__)


def detect_landing_files(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Classify the latest version of each landing file as 'matched' (with its feeds), 'unmatched' or 'ignored'."""
    workspace = Workspace(spark, source_dir, **settings)
    file_state = case_when(
        [(IS_IGNORED, "'ignored'"), ("feeds != ''", "'matched'")], "'unmatched'"
    )
    return (
        workspace.landing.sizes()
        .groupBy("file_path")
        .agg(
            *aliased_columns(
                newest="max(struct(modified_at, company_id, size_bytes))",
                version_count="count(*)",
            )
        )
        .selectExpr(
            *[
                "file_path",
                "newest.company_id",
                "newest.modified_at",
                "newest.size_bytes",
                "version_count",
            ],
            f"array_join(sort_array({matching_feeds(workspace.config.feeds)}), ',') AS feeds",
        )
        .selectExpr("*", f"{file_state} AS file_state")
    )


def peek_sheet_rows(
    spark: SparkSession, source_dir: str, rows: int = 10, **settings
) -> DataFrame:
    """Preview the top rows of each workbook's first sheet as text, to help locate titles and headers."""
    return (
        Workspace(spark, source_dir, **settings)
        .sheet_rows()
        .filter(f"sheet_idx = 0 AND row_no <= {int(rows)}")
        .selectExpr("batch_id", "row_no", *OWNER_KEY, f"{trim_cells('cells')} AS texts")
        .selectExpr("*", "array_compact(texts) AS filled")
        .filter("size(filled) > 0")
        .selectExpr(
            *["batch_id", "row_no", *OWNER_KEY],
            "size(filled) AS cell_count",
            "int(array_position(texts, filled[0])) - 1 AS first_pos",
            "array_join(filled, ' | ') AS row_text",
        )
    )


def build_validation_report(archive: Archive) -> DataFrame:
    """Return the validation result per batch and configured sheet, listing missing and actual sheets and headers."""
    validation_df = check_batches(
        archive.batches, archive.sheet_rows, archive.config.feeds
    )
    return validation_df.selectExpr(
        "batch_id", *OWNER_KEY, "sheet_names", "inline(verdicts)"
    ).selectExpr(
        *["batch_id", "sheet_label", *OWNER_KEY, "verdict"],
        "size(missing_headers) AS missing_count",
        "array_join(missing_headers, '|') AS missing_headers",
        "if(verdict = 'missing_sheet', sheet_names, NULL) AS found_sheets",
        "if(verdict = 'missing_columns', found_headers, NULL) AS found_headers",
    )


def validate_sheet_columns(
    spark: SparkSession, source_dir: str, report_dir: str | None = None, **settings
) -> DataFrame:
    """Validate each archived workbook against its feed and report missing sheets and columns.

    No tables are modified. The full report, including the sheets and headers found in invalid workbooks, is written
    to ``report_dir``, which must not exist yet and defaults to a new directory in the shared folder.
    """
    report_df = build_validation_report(
        Workspace(spark, source_dir, **settings).archive()
    )
    report_dir = report_dir or new_shared_path(spark, "validation")
    report_df.write.parquet(report_dir)
    log.info(
        "the sheets and headers found in failed workbooks are listed in %s", report_dir
    )
    return (
        spark.read.schema(report_df.schema)
        .parquet(report_dir)
        .drop("found_sheets", "found_headers")
    )


def validate_landing_files(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Validate the latest version of each landing file against its matching feeds before upload.

    Returns one row per file, feed and configured sheet, marked 'unreadable', 'missing_sheet', 'missing_columns'
    or 'ok', with the missing headers and the sheets or headers ``found`` instead.
    """
    archive = _landing_as_archive(Workspace(spark, source_dir, **settings))
    files_df = archive.batches.select("batch_id", "file_path", "read_error")
    return (
        build_validation_report(archive)
        .join(files_df, "batch_id")
        .selectExpr(
            *["file_path", "feed", "sheet_label", "company_id"],
            "if(read_error IS NULL, verdict, 'unreadable') AS verdict",
            "missing_headers",
            "array_join(coalesce(found_sheets, found_headers, array()), '|') AS found",
        )
    )


def _landing_as_archive(work: Workspace, feeds: Iterable[str] | None = None) -> Archive:
    """Build a temporary archive from the latest landing files. Decoded data is written only to the scratch folder."""
    files_df = explode_by_feed(
        work.landing.newest_versions(), work.config.choose(feeds)
    )
    files_df = materialize(
        files_df.selectExpr("*", "monotonically_increasing_id() AS batch_id")
    )
    decoded_df = materialize(
        decode(
            work.landing.with_bytes(files_df).select(
                "batch_id", *OWNER_KEY, "file_bytes"
            )
        )
    )
    batches_df = files_df.selectExpr(
        "batch_id",
        *OWNER_KEY,
        "file_path",
        "modified_at created_at",
        "date(modified_at) file_date",
    )
    return Archive(
        work.config,
        with_read_errors(batches_df, decoded_df),
        filter_readable_rows(decoded_df),
    )


def sheet_headers(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """List the headers of each configured sheet with their mapped target columns, if any."""
    archive = Workspace(spark, source_dir, **settings).archive()

    def build_column_mapping(feed: Feed) -> str:
        return literal_map(
            {field.source_header: field.target_column for field in feed.fields}
        )

    target_column = (
        f"{feed_setting(archive.config.feeds, build_column_mapping)}[header]"
    )
    return (
        _get_configured_sheet_headers(archive)
        .selectExpr("*", "posexplode(headers) AS (column_pos, header)")
        .filter("header IS NOT NULL")
        .selectExpr(
            *["batch_id", "sheet_label", "column_pos", *OWNER_KEY, "header"],
            f"if(array_position(headers, header) = column_pos + 1, {target_column}, NULL) AS target_column",
        )
    )


def header_drift(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Return uploads whose headers differ from the previous upload, with the added and removed headers."""
    headers_df = _get_configured_sheet_headers(
        Workspace(spark, source_dir, **settings).archive()
    )
    headers_df = headers_df.selectExpr(
        "batch_id",
        "created_at",
        *OWNER_KEY,
        "sheet_label",
        "array_compact(headers) AS headers",
    )
    history_df = before_each_row(
        headers_df.filter("size(headers) > 0"),
        [*OWNER_KEY, "sheet_label"],
        ["created_at", "batch_id"],
        previous=("max", "struct(created_at, batch_id, headers)"),
    )
    return history_df.filter("headers != previous.headers").selectExpr(
        *["batch_id", "sheet_label", *OWNER_KEY],
        "previous.batch_id AS previous_batch_id",
        "array_join(sort_array(array_except(headers, previous.headers)), '|') AS added",
        "array_join(sort_array(array_except(previous.headers, headers)), '|') AS removed",
    )


def _get_configured_sheet_headers(archive: Archive) -> DataFrame:
    feeds = archive.config.feeds
    sheets_df = build_sheet_catalog(
        filter_header_rows(archive.sheet_rows, feeds), feeds
    ).filter("sheet_label IS NOT NULL")
    return sheets_df.selectExpr("batch_id", "sheet_label", "header AS headers").join(
        archive.batches, "batch_id"
    )


def dry_run(
    work: Workspace, feed_name: str, rows: int = 3, from_landing: bool = False
) -> DataFrame:
    """Preview each company's latest batch of a feed without loading it, and log the target table definition.

    Returns each batch's validity, row count and first ``rows`` rows by ``line_no``. An empty batch yields one
    placeholder row with ``line_no`` 0. Set ``from_landing`` to preview the latest landing file instead.
    """
    star = work.star()
    feed = work.config.feed(feed_name)
    table = star.archive.tables[feed.target_table]
    log.info("a load of %s would write to:\n%s", feed.name, table.definition())
    archive = _landing_as_archive(work, [feed.name]) if from_landing else star.archive
    batches_by_company = archive.batches.filter(f"feed = {literal(feed.name)}").groupBy(
        "company_id"
    )
    latest_batches_df = batches_by_company.agg(
        *aliased_columns(batch="max_by(struct(*), struct(created_at, batch_id))")
    ).select("batch.*")
    archive = archive.only(latest_batches_df)
    validation_df = check_batches(latest_batches_df, archive.sheet_rows, [feed])
    # Limit each sheet to its first rows to keep the per-workbook window small.
    first_rows_df = archive.rows(feed, star.table).filter(
        f"{LINE_NUMBER} <= {max(int(rows), 1)}"
    )
    preview_df = first_rows_df.selectExpr(
        "batch_id",
        "true AS is_valid",
        f"sum(if({LINE_NUMBER} = 1, {SHEET_LINE_COUNT}, 0)) OVER (PARTITION BY batch_id) AS row_count",
        f"row_number() OVER (PARTITION BY batch_id ORDER BY sheet_idx, {LINE_NUMBER}) AS line_no",
        *[f"`{name}`" for name in table.columns],
    )
    return (
        validation_df.selectExpr(
            "company_id", "batch_id", "problem IS NULL AS is_valid"
        )
        .join(
            preview_df.filter(f"line_no <= {int(rows)}"),
            ["batch_id", "is_valid"],
            "left",
        )
        .fillna(0, ["row_count", "line_no"])
    )


def dry_run_preview(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Preview each company's latest sales export with ``dry_run``."""
    return dry_run(
        Workspace(spark, source_dir, **settings), "fact_inventory_outward"
    ).selectExpr(
        *["company_id", "line_no AS id", "batch_id", "is_valid", "row_count"],
        *["posting_date", "voucher_no", "product_code", "outward_value"],
    )
