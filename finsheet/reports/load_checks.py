"""Data quality checks for issues that a load does not report: suspect workbooks and control total mismatches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from finsheet.config import Config, Feed
from finsheet.functions.money import money, total
from finsheet.functions.sql import (
    any_of,
    is_in,
    literal,
    literal_array,
    literal_map,
    aliased_columns,
)
from finsheet.functions.text import normalize_code, trim
from finsheet.operators.lookup import enable_skew_join
from finsheet.operators.sheets import feed_setting, cast_fields, with_sheet_settings
from finsheet.operators.validation import check_batches, get_valid_batch_ids
from finsheet.plans.archive import Archive
from finsheet.plans.workspace import Workspace
from finsheet.session import run_concurrently, materialize, union_all
from finsheet.transforms import transform_of
from finsheet.transforms.credit import TOTAL_KEYWORDS, credit_limits

WARNING_MESSAGES = {
    "skipped_sheet": "the sheet lacks some of the feed's headers and was skipped",
    "no_total_row": "no total row ends the table of limits, so rows below it may have been read as limits",
    "no_summary_sheet": "the summary sheet is missing, so the limits have no type or interest rate",
    "no_title_date": "the title gives no existing date",
    "no_rows": "the workbook yields no rows",
    "no_banks": "the company has no bank list, so its accounts have no bank code",
}

AMOUNT_COLUMNS = ("outward_value", "inward_value", "debit_amount", "credit_amount")
# Columns and labels that identify an export's total row: "grand total", or "total movements" in account ledgers.
LABEL_COLUMNS = ("posting_date", "voucher_no", "description")
TOTAL_LABEL = "TỔNG CỘNG"
TOTAL_LABELS = {"fact_cashflow": "CỘNG PHÁT SINH"}


def load_warnings(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Write ``load_warnings``, with one row per valid batch and applicable warning in ``WARNING_MESSAGES``."""
    workspace = Workspace(spark, source_dir, **settings)
    feeds = workspace.config.feeds
    warnings_by_feed = {
        feed.name: _possible_warnings(workspace.config, feed) for feed in feeds
    }
    with workspace.warehouse.transaction() as tx:
        archive = workspace.archive(tx).sorted_by_feed(feeds, tx.stage)
        valid_df = check_batches(
            archive.not_failed(feeds), archive.sheet_rows, feeds
        ).filter("problem IS NULL")

        def stage_passed_checks(feed: Feed) -> DataFrame:
            return tx.stage(
                union_all(
                    _batches_without_warning(archive, feed, warning)
                    for warning in warnings_by_feed[feed.name]
                )
            )

        tasks = [
            partial(tx.stage, valid_df.drop("verdicts")),
            *(partial(stage_passed_checks, feed) for feed in feeds),
        ]
        valid_df, *passed_dfs = run_concurrently(spark, tasks)
        possible_warnings = feed_setting(
            feeds, lambda feed: literal_array(warnings_by_feed[feed.name])
        )
        side_sheets = feed_setting(
            feeds, lambda feed: literal_array(transform_of(feed).side_sheets)
        )
        candidates_df = valid_df.selectExpr(
            "*", f"explode({possible_warnings}) AS warning"
        )
        missing_sheets_df = valid_df.filter(
            f"size(array_except({side_sheets}, sheet_names)) > 0"
        )
        warning_dfs = [
            candidates_df.join(
                union_all(passed_dfs), ["batch_id", "warning"], "left_anti"
            ),
            missing_sheets_df.selectExpr("*", "'no_summary_sheet' AS warning"),
            valid_df.selectExpr(
                "*",
                "'skipped_sheet' AS warning",
                "explode(skipped_sheets) AS sheet_name",
            ),
        ]
        report_df = union_all(warning_dfs).selectExpr(
            *[
                "batch_id",
                "warning",
                "coalesce(sheet_name, '') AS sheet_name",
                "company_id",
                "feed",
            ],
            f"{literal_map(WARNING_MESSAGES)}[warning] AS message",
        )
        return tx.overwrite("load_warnings", report_df)


def _title_date_expr(config: Config, feed: Feed) -> str | None:
    """Return the SQL expression that the feed's transform uses to parse a date from a title row, if any."""
    build_metadata_exprs = transform_of(feed).facts
    return build_metadata_exprs(config).get("title") if build_metadata_exprs else None


def _possible_warnings(config: Config, feed: Feed) -> list[str]:
    """Return the warnings reported for a feed's batches unless they pass the corresponding check."""
    applicability = {
        "no_rows": True,
        "no_total_row": transform_of(feed).apply is credit_limits,
        "no_title_date": _title_date_expr(config, feed) is not None,
        "no_banks": feed.target_table == "dim_account_number",
    }
    return [
        warning for warning, is_applicable in applicability.items() if is_applicable
    ]


def _batches_without_warning(archive: Archive, feed: Feed, warning: str) -> DataFrame:
    """Return the feed's batches that pass the check for ``warning``."""
    if warning == "no_rows":
        passed_df = archive.rows(feed)
    elif warning == "no_total_row":
        passed_df = archive.records(feed).filter(
            is_in(f"lower({trim('stt')})", TOTAL_KEYWORDS)
        )
    elif warning == "no_title_date":
        # Read the raw rows, since a sheet with no records still has a title.
        raw_df = with_sheet_settings(archive.sheet_rows, [feed]).filter("is_read")
        titles_by_sheet = raw_df.selectExpr(
            "*", f"{_title_date_expr(archive.config, feed)} AS title"
        ).groupBy("batch_id", "sheet_idx")
        passed_df = titles_by_sheet.agg(
            *aliased_columns(day="min_by(title, if(title IS NULL, NULL, row_no)).day")
        ).filter("day IS NOT NULL")
    else:
        companies_with_banks_df = enable_skew_join(
            archive.table("dim_bank").select("company_id").distinct()
        )
        passed_df = archive.not_failed([feed]).join(
            companies_with_banks_df, "company_id", "left_semi"
        )
    return (
        passed_df.select("batch_id")
        .distinct()
        .selectExpr("*", f"{literal(warning)} AS warning")
    )


def control_total_check(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Reconcile line totals against the export's control totals for each ledger batch and amount column.

    ``verdict`` is 'balanced', 'differs' (lines were dropped, duplicated or parsed incorrectly) or 'no_total'.
    """
    workspace = Workspace(spark, source_dir, **settings)
    archive = workspace.archive()
    ledger_feeds = [
        feed
        for feed in archive.config.feeds
        if feed.load_mode == "range" and _mapped_columns(feed, AMOUNT_COLUMNS)
    ]
    status_expr = "CASE WHEN difference IS NULL THEN 'no_total' WHEN difference = 0 THEN 'balanced' ELSE 'differs' END"
    # No tables are modified: the transaction only stages the ledger rows until the report is materialized.
    with workspace.warehouse.transaction() as tx:
        archive = archive.sorted_by_feed(ledger_feeds, tx.stage)
        totals_df = union_all(
            run_concurrently(
                spark,
                [
                    partial(_compute_control_totals, archive, feed)
                    for feed in ledger_feeds
                ],
            )
        )
        batches_df = archive.not_failed(ledger_feeds)
        join_keys = ["batch_id", "feed"]
        valid_ids_df = get_valid_batch_ids(
            archive.sheet_rows.join(batches_df, join_keys, "left_semi"), ledger_feeds
        )
        amount_cols_expr = feed_setting(
            ledger_feeds,
            lambda feed: literal_array(_mapped_columns(feed, AMOUNT_COLUMNS)),
        )
        return materialize(
            batches_df.join(valid_ids_df, "batch_id", "left_semi")
            .join(totals_df, join_keys, "left")
            .selectExpr("*", f"posexplode({amount_cols_expr}) AS (nth, amount_column)")
            .selectExpr(
                *["batch_id", "amount_column", "company_id", "feed"],
                "coalesce(line_count, 0) AS line_count",
                "coalesce(line_totals[nth], 0) AS line_total",
                "printed_totals[nth] AS printed_total",
            )
            .selectExpr("*", f"{money('line_total - printed_total')} AS difference")
            .selectExpr("*", f"{status_expr} AS verdict")
        )


def _mapped_columns(feed: Feed, columns: tuple[str, ...]) -> list[str]:
    return [
        field.target_column for field in feed.fields if field.target_column in columns
    ]


def _compute_control_totals(archive: Archive, feed: Feed) -> DataFrame:
    """Compute the line count, and the line and control totals per amount, for each batch with lines or total rows."""
    amount_cols = _mapped_columns(feed, AMOUNT_COLUMNS)
    total_label = literal(TOTAL_LABELS.get(feed.name, TOTAL_LABEL))
    labeled_df = archive.records(feed).filter(
        any_of(
            f"{normalize_code(name)} = {total_label}"
            for name in _mapped_columns(feed, LABEL_COLUMNS)
        )
    )
    total_rows_df = cast_fields(labeled_df, feed.fields).filter(
        f"`{archive.tables[feed.target_table].date_column}` IS NULL"
    )
    position_cols = ["batch_id", "sheet_idx", "row_no"]
    rounded_amounts = [f"{money(name)} AS {name}" for name in amount_cols]
    entries_df = union_all(
        df.selectExpr(*position_cols, *rounded_amounts, f"{is_total} AS is_total")
        for df, is_total in ((archive.rows(feed), False), (total_rows_df, True))
    )
    # Exclude total rows that a transform also emits as lines. Lines with no source position never match a total row.
    has_position = " AND ".join(f"{name} IS NOT NULL" for name in position_cols)
    is_line = f"NOT (is_total OR max(is_total AND {has_position}) OVER (PARTITION BY {', '.join(position_cols)}))"
    line_totals = ", ".join(total(f"if(is_line, {name}, NULL)") for name in amount_cols)
    control_totals = ", ".join(
        money(f"sum(if(is_total, {name}, NULL))") for name in amount_cols
    )
    agg_exprs = aliased_columns(
        line_count="count_if(is_line)",
        line_totals=f"array({line_totals})",
        printed_totals=f"array({control_totals})",
    )
    # Repartition explicitly because Spark 4.1 can lose track of a union's output partitioning.
    flagged_df = entries_df.repartition(*position_cols).selectExpr(
        "*", f"{is_line} AS is_line"
    )
    return (
        flagged_df.groupBy("batch_id")
        .agg(*agg_exprs)
        .selectExpr("*", f"{literal(feed.name)} AS feed")
    )
