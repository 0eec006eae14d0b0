"""Hand-kept treasury workbooks: term deposits, loans, collateral and credit limits."""

from __future__ import annotations

from pyspark.sql import DataFrame

from finsheet.functions.cells import cell, is_number, read_as, trim_cells
from finsheet.functions.headers import find_column_by_name
from finsheet.functions.sql import (
    case_when,
    is_in,
    literal,
    aliased_columns,
    with_sql_columns,
)
from finsheet.functions.text import contains_any, first_word, trim
from finsheet.operators.sheets import (
    ORIGIN_COLUMNS,
    WHOLE_SHEET_WINDOW,
    fill_down,
    is_at_or_after,
    cast_fields,
)
from finsheet.transforms.registry import WARNING, Context, transform

# Words that label subtotal and total rows.
TOTAL_KEYWORDS = ("tổng", "cộng", "total")

# The collateral sheet: headers of its numbering and asset name columns, and the "not yet pledged" section.
NUMBERING_HEADER = "Stt"
ASSET_HEADER = "Tên tài sản"
UNPLEDGED = "CHƯA ĐƯA VÀO THẾ CHẤP"

# The summary sheet: its name, the "credit limit" word that opens a section, the short-term and long-term
# limit types with the words that announce them, and the "bank" header of the table that follows.
SUMMARY_SHEET = "Tổng hợp"
SECTION_KEYWORD = "HMTD"
SHORT_TERM = "Ngắn hạn"
LONG_TERM = "Dài hạn"
LIMIT_TYPE_KEYWORDS = {
    SHORT_TERM: ("NGẮN HẠN", "NGAN HAN"),
    LONG_TERM: ("DÀI HẠN", "DAI HAN"),
}
NEXT_TABLE_MARKER = "NGÂN HÀNG"

# The summary sheet has no header row. These are the positions of its cells, and the types of its figures.
NUMBERING_COLUMN_INDEX = 1
BANK_COLUMN_INDEX = 2
SUMMARY_FIGURES = {
    "credit_limit": (3, "decimal(18,2)"),
    "interest_rate": (6, "double"),
    "principal_balance": (9, "decimal(18,2)"),
}


@transform("fact_term_deposit", numbered="id")
def term_deposits(records: DataFrame, context: Context) -> DataFrame:
    """Numbered rows are deposits, the others subtotals. Rates are typed by hand, like '5,5%'."""
    deposits = records.filter(f"{is_number('stt')} AND passbook_no IS NOT NULL")
    return with_sql_columns(
        deposits,
        interest_rate="translate(interest_rate, ',%', '.')",
        bank_code="upper(bank_code)",
    )


@transform("fact_loan", numbered="id")
def loans(records: DataFrame, context: Context) -> DataFrame:
    contracts = records.filter(
        f"NOT {contains_any('lower(contract_no)', TOTAL_KEYWORDS)}"
    )
    return with_sql_columns(contracts, bank_code="upper(bank_code)")


@transform(
    "fact_collateral",
    numbered="row_id",
    adds={"bank_code": "string"},
    facts=lambda config: {
        "numbering_at": find_column_by_name(NUMBERING_HEADER),
        "asset_at": find_column_by_name(ASSET_HEADER),
    },
    all_rows=True,
)
def collateral(rows: DataFrame, context: Context) -> DataFrame:
    """A row numbered with a capital letter names the bank that the assets below it are pledged to."""
    names_bank = rf"numbering RLIKE r'^[A-Z]\z' AND NOT {contains_any('upper(asset)', [UNPLEDGED])}"
    bank = f"if({names_bank}, upper({first_word('asset')}), NULL)"
    return (
        rows.selectExpr(
            "*",
            f"{trim(cell('numbering_at'))} AS numbering",
            f"{cell('asset_at')} AS asset",
        )
        .selectExpr("*", f"{fill_down(bank)} AS bank_code")
        .filter(
            f"collateral_type IS NOT NULL AND (numbering IS NULL OR {is_number('numbering')})"
        )
    )


def parse_limit_sections(sheet_rows: DataFrame) -> DataFrame:
    """The summary sheet's figures per batch, bank and limit type; ``row_no`` is that of the first entry.

    The sheet stacks a short-term section, a long-term section and an unrelated table. Running windows tell
    each row which section it is in, and whether reading has begun or ended. A repeated bank's last entry counts.
    """
    opens = case_when(
        (
            f"{contains_any('line', [SECTION_KEYWORD])} AND {contains_any('line', words)}",
            literal(limit_type),
        )
        for limit_type, words in LIMIT_TYPE_KEYWORDS.items()
    )
    begins = f"opens = {literal(SHORT_TERM)}"
    ends = f"has_begun AND opens IS NULL AND upper(bank_name) = {literal(NEXT_TABLE_MARKER)}"
    figures = [
        f"{read_as(f'get(cells, {at})', kind)} AS {name}"
        for name, (at, kind) in SUMMARY_FIGURES.items()
    ]
    entries = (
        sheet_rows.filter(f"sheet_name = {literal(SUMMARY_SHEET)}")
        .repartition("batch_id")
        .selectExpr(
            "*",
            f"upper(array_join({trim_cells('cells')}, ' ')) AS line",
            f"{cell(NUMBERING_COLUMN_INDEX)} AS numbering",
            f"{trim(cell(BANK_COLUMN_INDEX))} AS bank_name",
        )
        .selectExpr("*", f"{opens} AS opens")
        .selectExpr(
            "*",
            f"{fill_down('opens')} AS limit_type",
            f"{is_at_or_after(begins)} AS has_begun",
        )
        .selectExpr("*", f"{is_at_or_after(ends)} AS has_ended")
        .filter(
            "has_begun AND NOT has_ended AND opens IS NULL AND bank_name IS NOT NULL"
        )
        .filter(f"numbering IS NULL OR {is_number('numbering')}")
    )
    entry = [
        *[name for name in ORIGIN_COLUMNS if name != "row_no"],
        "bank_name",
        "limit_type",
    ]
    last = aliased_columns(
        row_no="min(row_no)", figures=f"max_by(struct({', '.join(figures)}), row_no)"
    )
    return entries.groupBy(*entry).agg(*last).select(*entry, "row_no", "figures.*")


@transform(
    "fact_credit_limit_summary",
    adds={
        "id": "int",
        "credit_limit": "decimal(18,2)",
        "limit_type": "string",
        "interest_rate": "double",
    },
    side_sheets=(SUMMARY_SHEET,),
)
def credit_limits(records: DataFrame, context: Context) -> DataFrame:
    """The upper table down to its total, enriched from the summary sheet, plus long-term limits that it lacks."""
    is_total = is_in(f"lower({trim('stt')})", TOTAL_KEYWORDS)
    warning = f"if(max({is_total}) {WHOLE_SHEET_WINDOW}, NULL, 'no total row ends the table of limits')"
    upper_table = (
        records.selectExpr(
            "*", f"{is_at_or_after(is_total)} AS has_ended", f"{warning} AS {WARNING}"
        )
        .filter(
            f"NOT has_ended AND NOT {contains_any('lower(bank_code)', TOTAL_KEYWORDS)}"
        )
        .selectExpr("*", f"{trim('bank_code')} AS bank_name", "1 AS preference")
    )
    short_term_first = (
        f"PARTITION BY batch_id, bank_name ORDER BY limit_type != {literal(SHORT_TERM)}"
    )
    sections = parse_limit_sections(context.sheet_rows).selectExpr(
        "batch_id",
        "bank_name",
        f"row_number() OVER ({short_term_first}) AS preference",
        "struct(*) AS entry",
    )
    is_added = "row_no IS NULL"
    joined = (
        cast_fields(upper_table, context.feed.fields)
        .join(sections, ["batch_id", "bank_name", "preference"], "full")
        .filter(
            f"NOT {is_added} OR (entry.limit_type = {literal(LONG_TERM)} AND entry.credit_limit > 0)"
        )
    )
    when_added = {
        **{name: f"entry.{name}" for name in ORIGIN_COLUMNS if name != "batch_id"},
        "granted_limit": "entry.credit_limit",
        "principal_balance": "entry.principal_balance",
        "remaining_disbursement": "entry.credit_limit - entry.principal_balance",
    }
    return with_sql_columns(
        joined,
        **{
            name: f"if({is_added}, {value}, {name})"
            for name, value in when_added.items()
        },
        id="row_number() OVER (PARTITION BY batch_id ORDER BY row_no NULLS LAST, entry.row_no)",
        bank_code="upper(bank_name)",
        credit_limit="entry.credit_limit",
        limit_type="entry.limit_type",
        interest_rate="entry.interest_rate",
    )
