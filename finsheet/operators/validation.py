"""Validate workbooks against their feed's sheets and headers. Only header cells are kept after the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from finsheet.config import Feed
from finsheet.functions.sql import case_when, is_in, literal_array, aliased_columns
from finsheet.operators.sheets import (
    feed_setting,
    header_names,
    filter_header_rows,
    required_headers,
    with_sheet_settings,
)


def build_sheet_catalog(sheet_rows: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per sheet with its ``header`` array, which is empty if the feed doesn't read the sheet."""
    sheet_columns = [
        "batch_id",
        "feed",
        "sheet_idx",
        "sheet_name",
        "sheet_label",
        "is_read",
    ]
    header_aggs = aliased_columns(
        upper="first(if(is_read AND row_no = header_row, cells, NULL), true)",
        below="first(if(is_read AND header_depth = 2 AND row_no = header_row + 1, cells, NULL), true)",
    )
    return (
        with_sheet_settings(sheet_rows, feeds)
        .groupBy(*sheet_columns, "header_depth")
        .agg(*header_aggs)
        .selectExpr(
            *sheet_columns,
            f"coalesce({header_names(feeds, 'upper', 'below')}, array()) AS header",
        )
    )


def _collapse_body_rows(sheet_rows: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Keep candidate header rows and collapse the rest of each sheet into one row with null ``row_no`` and ``cells``.

    Spark sorts the input of an aggregate over arrays, whereas it deduplicates rows by hashing as it reads them.
    """

    def header_row_numbers(feed: Feed) -> str:
        row_numbers = {
            sheet.header_row + offset
            for sheet in feed.sheets
            for offset in range(feed.header_depth)
        }
        return literal_array(sorted(row_numbers), "int")

    sheet_columns = ["batch_id", "feed", "sheet_idx", "sheet_name"]
    return (
        sheet_rows.filter(is_in("feed", [feed.name for feed in feeds]))
        .selectExpr(
            "*",
            f"array_contains({feed_setting(feeds, header_row_numbers)}, row_no) AS may_head",
        )
        .selectExpr(
            *sheet_columns,
            "if(may_head, row_no, NULL) AS row_no",
            "if(may_head, cells, NULL) AS cells",
        )
        .distinct()
        .repartition("batch_id")
    )


def get_valid_batch_ids(sheet_rows: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the IDs of batches with all required sheets and headers. Like ``check_batches``, without the report."""
    if all(feed.required_fields for feed in feeds):
        sheet_rows = filter_header_rows(sheet_rows, feeds)
    else:
        sheet_rows = _collapse_body_rows(sheet_rows, feeds)
    is_valid_sheet = f"sheet_label IS NOT NULL AND size(array_except({required_headers(feeds)}, header)) = 0"
    valid = build_sheet_catalog(sheet_rows, feeds).filter(is_valid_sheet)
    if any(len(feed.sheets) > 1 for feed in feeds):
        expected_sheet_count = feed_setting(feeds, lambda feed: str(len(feed.sheets)))
        valid = (
            valid.groupBy("batch_id", "feed")
            .count()
            .filter(f"count = {expected_sheet_count}")
        )
    return valid.select("batch_id")


def check_batches(
    batches: DataFrame, sheet_rows: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Return the batches of the given feeds with their sheet validation results.

    ``verdicts`` has one entry per configured sheet, and ``problem`` describes the failures; it is null for a
    valid batch. ``sheet_names`` lists all sheets found, and ``skipped_sheets`` lists the additional sheets of an
    ``all_sheets`` feed that are missing required headers.
    """
    missing = f"array_except({required_headers(feeds)}, header)"
    sheets_agg = f"sort_array(collect_list(struct(sheet_idx, sheet_name, sheet_label, is_read, header, {missing} missing)))"
    workbooks = (
        build_sheet_catalog(_collapse_body_rows(sheet_rows, feeds), feeds)
        .groupBy("batch_id")
        .agg(*aliased_columns(sheets=sheets_agg))
    )

    labels = feed_setting(
        feeds, lambda feed: literal_array(sheet.label for sheet in feed.sheets)
    )
    matched_sheets = f"transform({labels}, label -> get(filter(sheets, s -> s.sheet_label = label), 0))"
    verdict = case_when(
        [
            ("s IS NULL", "'missing_sheet'"),
            ("size(s.missing) > 0", "'missing_columns'"),
        ],
        "'ok'",
    )
    verdicts = f"""zip_with({labels}, {matched_sheets}, (label, s) -> named_struct(
        'sheet_label', label,
        'verdict', {verdict},
        'missing_headers', coalesce(s.missing, {required_headers(feeds)}),
        'found_headers', array_compact(coalesce(s.header, array()))))"""
    error_message = """if(v.verdict = 'missing_sheet', concat('no sheet ', v.sheet_label),
        concat('sheet ', v.sheet_label, ' lacks ', array_join(v.missing_headers, ', ')))"""
    error_messages = (
        f"transform(filter(verdicts, v -> v.verdict != 'ok'), v -> {error_message})"
    )
    is_skipped = "s.is_read AND s.sheet_label IS NULL AND size(s.missing) > 0"
    return (
        batches.filter(is_in("feed", [feed.name for feed in feeds]))
        .join(workbooks, "batch_id", "left")
        .selectExpr(
            *batches.columns,
            f"{verdicts} AS verdicts",
            "coalesce(sheets.sheet_name, array()) AS sheet_names",
            f"coalesce(filter(sheets, s -> {is_skipped}).sheet_name, array()) AS skipped_sheets",
        )
        .selectExpr("*", f"nullif(array_join({error_messages}, '; '), '') AS problem")
    )
