"""Extract report dates from the title rows of a sheet.

Each expression evaluates one row (``row_no`` and ``cells``) and returns a struct whose ``day`` field is parsed from
the leftmost matching cell, or null if no cell matches. A matching cell with an invalid date yields a struct whose
``day`` is null.
"""

from __future__ import annotations

from finsheet.functions.sql import case_when
from finsheet.functions.text import WHITESPACE_PATTERN, contains_any

STATEMENT_TITLE_ROWS = 15
STOCK_TITLE_ROWS = 10

# Lowercase Vietnamese date phrases: "up to D/M/YYYY", "month M of YYYY" and "as of day D month M of YYYY".
END_DATE_PATTERN = (
    rf"đến ngày{WHITESPACE_PATTERN}+([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})"
)
MONTH_YEAR_PATTERN = rf"tháng{WHITESPACE_PATTERN}+([0-9]{{1,2}}){WHITESPACE_PATTERN}+năm{WHITESPACE_PATTERN}+([0-9]{{4}})"
AS_OF_DATE_PATTERN = rf"tại ngày{WHITESPACE_PATTERN}+([0-9]{{1,2}}){WHITESPACE_PATTERN}+{MONTH_YEAR_PATTERN}"

# Labels that identify an income statement's period cell: "accounting period" and "from".
ACCOUNTING_PERIOD_LABEL = "kỳ kế toán"
FROM_DATE_LABEL = "từ ngày"


def balance_sheet_date() -> str:
    return _parse_first_matching_cell(
        STATEMENT_TITLE_ROWS,
        [(f"line RLIKE r'{AS_OF_DATE_PATTERN}'", _extract_date(AS_OF_DATE_PATTERN))],
    )


def income_statement_date() -> str:
    has_end_date = f"{contains_any('line', [ACCOUNTING_PERIOD_LABEL, FROM_DATE_LABEL])} AND line RLIKE r'{END_DATE_PATTERN}'"
    has_month_year = f"{contains_any('line', [ACCOUNTING_PERIOD_LABEL])} AND line RLIKE r'{MONTH_YEAR_PATTERN}'"
    return _parse_first_matching_cell(
        STATEMENT_TITLE_ROWS,
        [
            (has_end_date, _extract_date(END_DATE_PATTERN)),
            (has_month_year, _extract_month_end()),
        ],
    )


def stock_snapshot_date() -> str:
    """Extract the stock snapshot date. Unlike the financial statement parsers, this skips invalid dates."""
    date_exprs = [_extract_date(END_DATE_PATTERN), _extract_month_end()]
    return _parse_first_matching_cell(
        STOCK_TITLE_ROWS,
        [(f"{date_expr} IS NOT NULL", date_expr) for date_expr in date_exprs],
    )


def _parse_first_matching_cell(
    max_title_rows: int, rules: list[tuple[str, str]]
) -> str:
    parsed_date = case_when(
        (condition, f"named_struct('day', {date_expr})")
        for condition, date_expr in rules
    )
    lines = "transform(filter(cells, c -> c RLIKE '[0-9]{4}'), c -> lower(c))"
    return f"if(row_no <= {max_title_rows}, get(array_compact(transform({lines}, line -> {parsed_date})), 0), NULL)"


def _extract_date(pattern: str) -> str:
    return _make_date(
        _extract_group(pattern, 3),
        _extract_group(pattern, 2),
        _extract_group(pattern, 1),
    )


def _extract_month_end() -> str:
    return f"last_day({_make_date(_extract_group(MONTH_YEAR_PATTERN, 2), _extract_group(MONTH_YEAR_PATTERN, 1), '1')})"


def _make_date(year: str, month: str, day: str) -> str:
    return f"try_cast(concat(nullif({year}, '0000'), '-', {month}, '-', {day}) AS date)"


def _extract_group(pattern: str, group_index: int) -> str:
    return f"regexp_extract(line, r'{pattern}', {group_index})"
