"""Unpivot the three wide sheets of the annual business plan into one table of monthly targets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from finsheet.config import Config, ConfigError
from finsheet.functions.cells import cell, read_as
from finsheet.functions.headers import find_first_column
from finsheet.functions.sql import case_when, literal
from finsheet.functions.text import trim
from finsheet.operators.sheets import ORIGIN_COLUMNS
from finsheet.transforms.registry import Context, transform
from finsheet.transforms.statements import BALANCE_SHEET, INCOME_STATEMENT

# Names of the sheets with income, balance and turnover targets, and their code headers in lower case.
INCOME_SHEET = "KQKD_pa1"
BALANCE_PLAN_SHEET = "CĐKT_pa1"
TURNOVER_SHEET = "Target_Vong_Quay"
INCOME_CODE_HEADER = "mã số"
TURNOVER_CODE_HEADER = "mã"

_AMOUNT_TYPE = "decimal(18,2)"
_UNROUNDED_TYPE = "decimal(38,18)"


def _locate_plan_columns(config: Config) -> dict[str, str]:
    month_column = find_first_column(
        lambda header: f"upper({header}) = concat('T', month_no)"
    )
    return {
        "code_at": find_first_column(
            lambda header: f"lower({header}) = {literal(INCOME_CODE_HEADER)}"
        ),
        "annual_at": find_first_column(
            lambda header: f"contains({header}, '{config.plan_year}')"
        ),
        "months_at": f"if(header IS NULL, NULL, transform(sequence(1, 12), month_no -> {month_column}))",
    }


@transform(
    "fact_business_plan",
    adds={"month": "date", "indicator_code": "string", "target_amount": _AMOUNT_TYPE},
    facts=_locate_plan_columns,
    all_rows=True,
    row_order=("row_no", "month"),
)
def monthly_targets(rows: DataFrame, context: Context) -> DataFrame:
    """Unpivot the month columns T1 to T12.

    The annual amount is split evenly across months for turnover targets and for balance lines with no monthly amounts.
    """
    unknown_sheets = {sheet.label for sheet in context.feed.sheets} - {
        INCOME_SHEET,
        BALANCE_PLAN_SHEET,
        TURNOVER_SHEET,
    }
    if unknown_sheets:
        raise ConfigError(
            f"{context.feed.name}: no rule for the plan sheets {sorted(unknown_sheets)}"
        )
    is_income, is_balance, is_turnover = (
        f"sheet_name = {literal(name)}"
        for name in (INCOME_SHEET, BALANCE_PLAN_SHEET, TURNOVER_SHEET)
    )
    code = trim(cell(f"if({is_income}, code_at, 0)"))
    parsed_rows = rows.selectExpr(
        "*",
        f"{code} AS code",
        f"{read_as(code, _UNROUNDED_TYPE)} AS code_number",
        f"coalesce({read_as('get(cells, annual_at)', _UNROUNDED_TYPE)}, 0) AS annual",
        f"transform(months_at, place -> {read_as('get(cells, place)', _AMOUNT_TYPE)}) AS amounts",
    )
    integer_code = "string(if(code_number < 0, ceil(code_number), floor(code_number)))"
    indicator_code = case_when(
        [
            (is_income, f"concat('{INCOME_STATEMENT}_', {integer_code})"),
            (is_balance, f"concat('{BALANCE_SHEET}_', coalesce({integer_code}, code))"),
            (
                f"lower(code) != {literal(TURNOVER_CODE_HEADER)} AND annual_at IS NOT NULL",
                "code",
            ),
        ]
    )
    is_spread = f"{is_turnover} OR ({is_balance} AND array_max(amounts) IS NULL)"
    months = f"filter(sequence(1, 12), m -> {is_turnover} OR get(months_at, m - 1) IS NOT NULL)"
    return (
        parsed_rows.selectExpr(
            "*", f"{indicator_code} AS indicator_code", f"{is_spread} AS is_spread"
        )
        .selectExpr(
            "*", f"explode(if(indicator_code IS NULL, NULL, {months})) AS month_no"
        )
        .selectExpr(
            *ORIGIN_COLUMNS,
            "indicator_code",
            f"make_date({context.config.plan_year}, month_no, 1) AS month",
            f"if(is_spread, try_cast(annual / 12 AS {_AMOUNT_TYPE}), coalesce(get(amounts, month_no - 1), 0)) target_amount",
        )
    )
