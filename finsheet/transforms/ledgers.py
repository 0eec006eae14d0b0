"""Transforms for accounting system exports: ledgers, sales, purchases, receivables, payables and inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from finsheet.functions.sql import with_sql_columns
from finsheet.functions.text import WHITESPACE_PATTERN, trim
from finsheet.functions.titles import stock_snapshot_date
from finsheet.operators.sheets import fill_down
from finsheet.transforms.registry import WARNING, Context, transform

# Matches a lowercased ledger heading: "account:" followed by the account code.
ACCOUNT_HEADING_PATTERN = (
    rf"^{WHITESPACE_PATTERN}*tài khoản:{WHITESPACE_PATTERN}*([a-z0-9_]+)"
)

DEBT_AMOUNT_COLUMNS = (
    "debit_amount",
    "credit_amount",
    "ending_debit_balance",
    "ending_credit_balance",
)


@transform("fact_cashflow", numbered="id", adds={"account_no": "string"})
def account_ledger(records: DataFrame, context: Context) -> DataFrame:
    """Forward-fill account numbers from headings, then drop rows with no voucher (headings, balances and totals)."""
    account_code = f"nullif(upper(regexp_extract(lower(posting_date), r'{ACCOUNT_HEADING_PATTERN}', 1)), '')"
    looks_like_date = "posting_date BETWEEN '0' AND '9'"
    heading_account = f"if({looks_like_date}, NULL, {account_code})"
    return records.selectExpr(
        "*", f"{fill_down(heading_account)} AS account_no"
    ).filter("voucher_no IS NOT NULL")


@transform("fact_inventory_outward", "fact_inventory_inward", numbered="id")
def stock_movements(records: DataFrame, context: Context) -> DataFrame:
    """Keep sales or purchase lines, dropping total rows, which lack a voucher number or product code."""
    return records.filter("voucher_no IS NOT NULL AND product_code IS NOT NULL")


@transform(
    "fact_accounts_receivable", numbered="id", zero_if_missing=DEBT_AMOUNT_COLUMNS
)
def customer_debts(records: DataFrame, context: Context) -> DataFrame:
    """Keep rows with any non-null date or document number, even if the value is only a label."""
    return records.filter(
        "coalesce(posting_date, voucher_no, invoice_no, invoice_date) IS NOT NULL"
    )


@transform("fact_accounts_payable", numbered="id", zero_if_missing=DEBT_AMOUNT_COLUMNS)
def supplier_debts(records: DataFrame, context: Context) -> DataFrame:
    return records.filter("partner_code IS NOT NULL AND voucher_no IS NOT NULL")


@transform(
    "fact_inventory_balance",
    numbered="id",
    adds={"snapshot_date": "date"},
    facts=lambda config: {"title": stock_snapshot_date()},
)
def stock_snapshot(records: DataFrame, context: Context) -> DataFrame:
    """Return stock per warehouse and product as of the sheet title's date, falling back to the batch's file date."""
    stock_rows = records.filter(
        "warehouse_code IS NOT NULL AND product_code IS NOT NULL"
    )
    return with_sql_columns(
        stock_rows.join(
            context.batches.select("batch_id", "file_date"), "batch_id", "left"
        ),
        warehouse_code=trim("warehouse_code"),
        product_code=trim("product_code"),
        snapshot_date="coalesce(title.day, file_date)",
        **{
            WARNING: "if(title IS NULL, 'the title gives no date, the file date is used', NULL)"
        },
    )
