"""Data quality checks for silent load issues: invalid cells, dropped rows, balance mismatches and orphan keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from finsheet.config import Feed, Field
from finsheet.functions.cells import read_as, parse_trimmed
from finsheet.functions.money import money
from finsheet.functions.sketches import distinct_estimate, distinct_sketch
from finsheet.functions.sql import (
    case_when,
    is_in,
    literal_array,
    literal_map,
    aliased_columns,
)
from finsheet.functions.text import normalize_code, trim
from finsheet.operators.periods import OWNER_KEY
from finsheet.operators.sheets import field_text, unpivot_records
from finsheet.plans.workspace import Workspace
from finsheet.session import union_all

# Required fields per ledger feed, in alphabetical order. A row missing any of them is treated as a total row.
REQUIRED_FIELDS = {
    "fact_cashflow": ("voucher_no",),
    "fact_inventory_outward": ("product_code", "voucher_no"),
    "fact_inventory_inward": ("product_code", "voucher_no"),
    "fact_accounts_payable": ("partner_code", "voucher_no"),
}

MOVEMENT_TABLES = ("fact_inventory_outward", "fact_inventory_inward")
DIMENSION_BY_KEY = {
    "product_code": "dim_product",
    "warehouse_code": "dim_warehouse",
    "partner_code": "dim_partner",
}

_ROW_KEY = ["batch_id", "sheet_idx", "row_no"]
_PROBLEM_BY_TYPE = {
    "date": "bad_date",
    "timestamp_ntz": "bad_date",
    "boolean": "bad_boolean",
}


def quarantine_bad_cells(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Write cells that fail type conversion or exceed their column's maximum length to ``bad_cells``.

    Counts per feed, column and problem are written to ``bad_cell_counts``.
    """
    workspace = Workspace(spark, source_dir, **settings)
    feeds = [feed for feed in workspace.config.feeds if feed.fields]
    target_column = f"{_per_field_array(feeds, lambda field: field.target_column)}[field_no] AS target_column"
    with workspace.warehouse.transaction() as tx:
        cells = unpivot_records(
            workspace.archive(tx).bodies(feeds), feeds, workspace.config.blank_tokens
        )
        bad_cells = _with_problems(cells, feeds).selectExpr(
            *_ROW_KEY, target_column, *OWNER_KEY, "problem", "text AS raw_value"
        )
        bad_cells = tx.overwrite("bad_cells", bad_cells)
        tx.overwrite(
            "bad_cell_counts",
            bad_cells.groupBy("feed", "target_column", "problem").agg(
                *aliased_columns(cells="count(*)")
            ),
        )
    return bad_cells


def _with_problems(cells: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return the cells that fail type or length validation, with the reason in ``problem``."""
    data_types = sorted(
        {field.column_type for feed in feeds for field in feed.fields}, reverse=True
    )
    max_length = (
        f"{_per_field_array(feeds, lambda field: field.max_length, 'int')}[field_no]"
    )

    def build_check(data_type: str) -> str:
        if data_type == "string":
            return f"if(length(text) > {max_length}, 'too_long', NULL)"
        parsed = (
            read_as("text", data_type)
            if data_type == "boolean"
            else parse_trimmed("trimmed", data_type)
        )
        return f"if({parsed} IS NULL, '{_PROBLEM_BY_TYPE.get(data_type, 'bad_number')}', NULL)"

    type_expr = f"{_per_field_array(feeds, lambda field: field.column_type)}[field_no]"
    problem_expr = case_when(
        [
            ("text IS NULL", "NULL"),
            *(
                (f"kind = '{data_type}'", build_check(data_type))
                for data_type in data_types
            ),
        ]
    )
    # Use explode to drop valid cells: a filter would be pushed down and re-evaluate the trim for every check.
    return (
        cells.selectExpr(
            "*",
            f"{type_expr} AS kind",
            f"if({type_expr} = 'string', NULL, {trim('text')}) AS trimmed",
        )
        .selectExpr("*", f"{problem_expr} AS found")
        .selectExpr("*", "explode(if(found IS NULL, NULL, array(found))) AS problem")
    )


def approx_column_profile(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Profile each feed's fields: record count, blank count, maximum length and approximate distinct count."""
    archive = Workspace(spark, source_dir, **settings).archive()
    feeds = [feed for feed in archive.config.feeds if feed.fields]
    aggs = aliased_columns(
        record_count="count(*)",
        blank_count="count_if(text IS NULL)",
        max_length="coalesce(max(length(text)), 0)",
        distinct_values=distinct_estimate(distinct_sketch("text")),
    )
    return (
        unpivot_records(archive.bodies(feeds), feeds, archive.config.blank_tokens)
        .groupBy("field_no")
        .agg(*aggs)
        .selectExpr(
            f"{literal_array(feed.name for feed in feeds for _ in feed.fields)}[field_no] AS feed",
            f"{_per_field_array(feeds, lambda field: field.target_column)}[field_no] AS target_column",
            *["record_count", "blank_count", "max_length", "distinct_values"],
        )
    )


def _per_field_array(
    feeds: Sequence[Feed],
    get_value: Callable[[Field], object],
    element_type: str = "string",
) -> str:
    """Build a SQL array literal with one element per field across all feeds."""
    return literal_array(
        [get_value(field) for feed in feeds for field in feed.fields], element_type
    )


def dropped_ledger_rows(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Write dated rows that loads discard as total rows to ``dropped_rows``, including all their cells.

    Actual total rows have no date, so these may be transactions with a required field left blank.
    """
    workspace = Workspace(spark, source_dir, **settings)
    feeds = [feed for feed in workspace.config.feeds if feed.name in REQUIRED_FIELDS]
    get_text = partial(field_text, feeds, blank_tokens=workspace.config.blank_tokens)
    blank_checks = []
    for name in sorted({name for names in REQUIRED_FIELDS.values() for name in names}):
        is_required = is_in(
            "feed", [feed for feed, names in REQUIRED_FIELDS.items() if name in names]
        )
        blank_checks.append(
            f"if({is_required} AND {get_text(name)} IS NULL, '{name}', NULL)"
        )
    with workspace.warehouse.transaction() as tx:
        body_rows = workspace.archive(tx).bodies(feeds)
        lines = body_rows.selectExpr(
            "*",
            f"{get_text('posting_date')} AS date_text",
            f"concat_ws(',', {', '.join(blank_checks)}) AS blank_fields",
        )
        dropped = lines.filter("blank_fields != ''").selectExpr(
            *_ROW_KEY,
            *OWNER_KEY,
            f"{read_as('date_text', 'date')} AS posting_date",
            "blank_fields",
            "cells",
        )
        return tx.overwrite(
            "dropped_rows", dropped.filter("posting_date IS NOT NULL")
        ).drop("cells")


def running_balance_breaks(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Return ledger lines whose stated balance differs from the previous balance plus the line's net movement."""
    lines = (
        Workspace(spark, source_dir, **settings)
        .archive()
        .yields("fact_cashflow")
        .filter("account_no IS NOT NULL")
    )
    stated_balance = "coalesce(debit_balance, 0) - coalesce(credit_balance, 0)"
    previous_balance = f"lag({stated_balance}) OVER (PARTITION BY batch_id, sheet_idx, account_no ORDER BY id)"
    return (
        lines.selectExpr(
            *["batch_id", "sheet_idx", "id", "company_id", "account_no", "voucher_no"],
            f"{money(f'{previous_balance} + coalesce(debit_amount, 0) - coalesce(credit_amount, 0)')} AS expected_balance",
            f"{money(stated_balance)} AS stated_balance",
        )
        .filter("stated_balance != expected_balance")
        .selectExpr("*", f"{money('stated_balance - expected_balance')} AS difference")
    )


def orphan_fact_keys(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Return product, warehouse and partner codes in sales and purchases missing from the company's dimensions."""
    star = Workspace(spark, source_dir, **settings).star()
    table_names = [*MOVEMENT_TABLES, *DIMENSION_BY_KEY.values()]
    tables = dict(zip(table_names, star.tables(*table_names)))
    stack_args = ", ".join(
        f"'{column}', {normalize_code(column)}" for column in DIMENSION_BY_KEY
    )
    fact_keys = union_all(
        tables[name].selectExpr(
            "company_id",
            f"'{name}' AS target_table",
            f"stack(3, {stack_args}) AS (key_column, code)",
        )
        for name in MOVEMENT_TABLES
    )
    dimension_keys = union_all(
        tables[name].selectExpr(
            "company_id",
            f"'{column}' AS key_column",
            f"{normalize_code(column)} AS code",
        )
        for column, name in DIMENSION_BY_KEY.items()
    )
    return (
        fact_keys.filter("code IS NOT NULL")
        .groupBy(*fact_keys.columns)
        .agg(*aliased_columns(fact_rows="count(*)"))
        .join(dimension_keys, dimension_keys.columns, "left_anti")
        .select(*fact_keys.columns, "fact_rows")
    )


def missing_bank_codes(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Return banks that have a configured short code but are missing from a company's bank list."""
    workspace = Workspace(spark, source_dir, **settings)
    expected = workspace.config.word_list("bank_short_code")
    return (
        workspace.star()
        .table("dim_bank")
        .groupBy("company_id")
        .agg(
            *aliased_columns(
                present=f"collect_set(if({is_in('bank_code', expected)}, bank_code, NULL))"
            )
        )
        .selectExpr(
            "company_id",
            f"explode(array_except({literal_array(expected)}, present)) AS bank_code",
        )
        .selectExpr("*", f"{literal_map(expected)}[bank_code] AS short_code")
    )


def unmatched_bank_names(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Return the raw bank names of accounts with no matching bank. A company's accounts come from a single sheet."""
    accounts = (
        Workspace(spark, source_dir, **settings).star().table("dim_account_number")
    )
    return (
        accounts.groupBy(
            "company_id", *aliased_columns(bank_name="coalesce(bank_name, '')")
        )
        .agg(
            *aliased_columns(
                unmatched_rows="count_if(bank_code IS NULL)", accounts="count(*)"
            )
        )
        .selectExpr(
            "* EXCEPT (accounts)",
            "sum(accounts) OVER (PARTITION BY company_id) AS company_rows",
        )
        .filter("unmatched_rows > 0")
    )
