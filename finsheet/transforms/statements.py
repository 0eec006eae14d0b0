"""Transforms for the balance sheet (form B01), the income statement (form B02) and their line item hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from finsheet.config import Config
from finsheet.functions.cells import cell
from finsheet.functions.headers import find_first_column, find_last_column
from finsheet.functions.sql import case_when, is_in, literal, with_sql_columns
from finsheet.functions.text import contains_any, first_word, is_uppercase, trim
from finsheet.functions.titles import balance_sheet_date, income_statement_date
from finsheet.operators.sheets import (
    RUNNING_WINDOW,
    PRECEDING_ROWS_WINDOW,
    is_at_or_after,
    cast_fields,
)
from finsheet.transforms.registry import Context, transform

BALANCE_SHEET = "B01-DN"
INCOME_STATEMENT = "B02-DN"

# Header keywords for the code column ("code") and the name column ("indicator", "assets", "capital").
CODE_HEADERS = ("mã",)
NAME_HEADERS = ("chỉ tiêu", "tài sản", "nguồn vốn")
COLUMN_NUMBERS = ("1", "2", "3", "4", "5")

# Titles of the income statement and the balance sheet. Each can appear in the other statement's sheet.
INCOME_TITLE = "kết quả hoạt động kinh doanh"
BALANCE_TITLE = "tình hình tài chính"

# Name prefix patterns for any line item, a top-level part, and a group with a Roman numeral.
LINE_START_PATTERN = r"^([A-D]\.|(I|II|III|IV|V|VI|VII)\.|[1-9]\.|- )"
PART_START_PATTERN = r"^([A-D]\.|[CD] -)"
GROUP_START_PATTERN = r"^(I|II|III|IV|V|VI|VII)\."

TREE_LEVELS = 3
TREE_COLUMNS = {
    "report_type": "string",
    "sort_index": "int",
    "item_id": "string",
    "item_code": "string",
    "item_name": "string",
    "item_level": "int",
    "parent_id": "string",
    "parent_sort_index": "int",
}

# Spreadsheets store the code 110 as "110.0".
_LINE_CODE = rf"regexp_replace({trim('indicator_code')}, r'\.0\z', '')"


@transform(
    "fact_balance_sheet",
    adds={"reporting_date": "date"},
    facts=lambda config: {"title": balance_sheet_date()},
    zero_if_missing=("ending_balance", "beginning_balance"),
)
def balance_sheet(records: DataFrame, context: Context) -> DataFrame:
    """Keep line items with a code of three or more digits, and take the reporting date from the sheet title."""
    line_items = records.filter(rf"{_LINE_CODE} RLIKE r'^[0-9]{{3,}}\z'")
    return with_sql_columns(
        line_items,
        indicator_code=f"concat('{BALANCE_SHEET}_', {_LINE_CODE})",
        reporting_date="title.day",
    )


@transform(
    "fact_income_statement",
    adds={"month": "date", "ytd_amount": "decimal(18,2)"},
    facts=lambda config: {"title": income_statement_date()},
)
def income_statement(records: DataFrame, context: Context) -> DataFrame:
    """Keep line items with a code, zero-pad it to two characters, and take the period end date from the sheet title."""
    indicator_code = f"concat('{INCOME_STATEMENT}_', if(length({_LINE_CODE}) = 1, '0', ''), {_LINE_CODE})"
    line_items = cast_fields(
        records.filter("indicator_code IS NOT NULL"), context.feed.fields
    )
    return with_sql_columns(
        line_items,
        indicator_code=indicator_code,
        month="title.day",
        ytd_amount="current_period_amount",
    )


def _locate_tree_columns(config: Config) -> dict[str, str]:
    def is_code_header(header: str) -> str:
        return contains_any(f"lower({header})", CODE_HEADERS)

    def is_name_header(header: str) -> str:
        return f"{contains_any(f'lower({header})', NAME_HEADERS)} AND NOT {is_code_header(header)}"

    return {
        "code_at": find_last_column(is_code_header),
        "name_at": find_first_column(is_name_header),
    }


@transform(
    "dim_report_item_b01", adds=TREE_COLUMNS, facts=_locate_tree_columns, all_rows=True
)
def balance_sheet_tree(rows: DataFrame, context: Context) -> DataFrame:
    """Build the balance sheet hierarchy, stopping at any income statement that follows on the same sheet."""
    rows = _with_item_code_and_name(rows).selectExpr(
        "*",
        f"{is_at_or_after(contains_any('lower_name', [INCOME_TITLE]))} AS has_ended",
    )
    return _build_hierarchy(
        _extract_report_lines(rows.filter("NOT has_ended"), context.config),
        BALANCE_SHEET,
    )


@transform(
    "dim_report_item_b02", adds=TREE_COLUMNS, facts=_locate_tree_columns, all_rows=True
)
def income_statement_tree(rows: DataFrame, context: Context) -> DataFrame:
    rows = _with_item_code_and_name(rows).filter(
        f"NOT {contains_any('lower_name', [BALANCE_TITLE])}"
    )
    return _build_hierarchy(
        _extract_report_lines(rows, context.config), INCOME_STATEMENT
    )


def _with_item_code_and_name(rows: DataFrame) -> DataFrame:
    code = trim(cell("coalesce(code_at, 1)"))
    name = trim(cell("coalesce(name_at, 0)"))
    return rows.selectExpr("*", f"{code} item_code", f"{name} item_name").selectExpr(
        "*", "lower(item_name) lower_name"
    )


def _extract_report_lines(rows: DataFrame, config: Config) -> DataFrame:
    """Drop repeated headers, signatures and notes, and assign a ``sort_index`` to rows that look like line items."""
    is_header = is_in("lower_name", NAME_HEADERS + COLUMN_NUMBERS)
    is_noise = contains_any(
        "lower_name", [term.lower() for term in config.word_list("report_noise")]
    )
    is_line_item = f"item_code IS NOT NULL OR {is_uppercase('item_name')} OR item_name RLIKE r'{LINE_START_PATTERN}'"
    line_items = rows.filter(f"NOT {is_header} AND NOT {is_noise} AND ({is_line_item})")
    return line_items.selectExpr("*", f"row_number() {RUNNING_WINDOW} AS sort_index")


def _build_hierarchy(line_items: DataFrame, report_type: str) -> DataFrame:
    """Set each item's parent to the nearest preceding higher-level item, using one window per non-root level."""
    synthetic_code = f"concat('NODE_', translate({first_word('item_name')}, '.-', ''), '_', sort_index)"
    level = case_when(
        [
            (
                f"{is_uppercase('item_name')} OR item_name RLIKE r'{PART_START_PATTERN}'",
                "0",
            ),
            (f"item_name RLIKE r'{GROUP_START_PATTERN}'", "1"),
            ("length(item_code) > 2", "2"),
        ],
        otherwise="1",
    )
    parent = case_when(
        (
            f"item_level = {child_level}",
            f"last(if(item_level < {child_level}, struct(item_id, sort_index), NULL), true) {PRECEDING_ROWS_WINDOW}",
        )
        for child_level in range(1, TREE_LEVELS)
    )
    return (
        line_items.selectExpr(
            "*",
            f"{literal(report_type)} AS report_type",
            f"concat('{report_type}_', coalesce(item_code, {synthetic_code})) AS item_id",
            f"{level} AS item_level",
        )
        .selectExpr("*", f"{parent} AS parent")
        .selectExpr(
            "*", "parent.item_id AS parent_id", "parent.sort_index AS parent_sort_index"
        )
    )
