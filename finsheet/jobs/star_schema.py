"""Load the star schema from the archive, either in full or one table at a time.

Each table's job is idempotent: it validates the table's batches, applies the unprocessed ones, and returns the
business columns of the written table. Batch outcomes are recorded in ``load_results``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from finsheet.functions.sql import literal, aliased_columns
from finsheet.plans.loader import reset_load_state
from finsheet.plans.tables import get_required_feeds, target_tables
from finsheet.plans.workspace import Workspace
from finsheet.session import run_concurrently, union_all


def rebuild_warehouse(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Rebuild all tables from the archive and return row and batch counts per company and table.

    Existing tables are replaced in a single commit. Rollbacks are undone, and rows from purged batches are lost.
    """
    workspace = Workspace(spark, source_dir, **settings)
    tables = target_tables(workspace.config)
    with workspace.warehouse.transaction() as tx:
        reset_load_state(tx, list(tables.values()))
        workspace.load_within(tx)
    snapshot = workspace.warehouse.snapshot()

    def read_lineage(table_name: str) -> DataFrame:
        return snapshot.read(table_name).selectExpr(
            "company_id", f"{literal(table_name)} AS target_table", "batch_id"
        )

    lineage = union_all(
        run_concurrently(
            spark, [partial(read_lineage, table_name) for table_name in tables]
        )
    )
    aggregations = aliased_columns(
        row_count="sum(count)",
        batch_count="count(*)",
        last_batch_id="max(struct(created_at, batch_id)).batch_id",
    )
    return (
        lineage.groupBy("company_id", "target_table", "batch_id")
        .count()
        .join(
            workspace.control("batch_registry", snapshot).select(
                "batch_id", "created_at"
            ),
            "batch_id",
            "left",
        )
        .groupBy("company_id", "target_table")
        .agg(*aggregations)
    )


def load_table(workspace: Workspace, table_name: str) -> DataFrame:
    """Load a table and its lookup dependencies, and return it with key and lineage columns."""
    return workspace.load(get_required_feeds(workspace.config, table_name)).read(
        table_name
    )


def _load(workspace: Workspace, table_name: str, columns: str) -> DataFrame:
    return load_table(workspace, table_name).selectExpr(*columns.split())


def dim_bank_load(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Load the bank dimension, including the short codes used in loan and deposit sheets."""
    columns = "batch_id row_no company_id bank_code bank_name code1 code2"
    return _load(Workspace(spark, source_dir, **settings), "dim_bank", columns)


def dim_account_number_load(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Load company bank accounts with their bank codes. Also loads the bank dimension."""
    columns = "batch_id row_no company_id account_bank bank_name bank_code"
    return _load(
        Workspace(spark, source_dir, **settings), "dim_account_number", columns
    )


def dim_account_load(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Load the chart of accounts, including the bank account number of each bank deposit account."""
    columns = "batch_id row_no company_id account_no account_name account_bank"
    return _load(Workspace(spark, source_dir, **settings), "dim_account", columns)


def dim_partner_load(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Load customers and suppliers into one dimension, flagging partners that are both."""
    columns = (
        "batch_id row_no company_id partner_code partner_name address tax partner_group"
    )
    return _load(Workspace(spark, source_dir, **settings), "dim_partner", columns)


def dim_warehouse_load(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Load the warehouse dimension, a purely config-driven feed. Surrogate keys restart on each full load."""
    columns = "company_id row_key batch_id row_no warehouse_code warehouse_name"
    workspace = Workspace(spark, source_dir, **settings)
    key_restart_config = workspace.config.with_table(
        "dim_warehouse", surrogate_key="restart"
    )
    return _load(workspace.with_config(key_restart_config), "dim_warehouse", columns)


def dim_product_load(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Load products from all catalogue sheets, dropping total rows and duplicates and categorising by keyword."""
    columns = "company_id sheet_idx product_code batch_id row_no product_name unit_of_measure product_category"
    return _load(Workspace(spark, source_dir, **settings), "dim_product", columns)


def dim_report_item_load(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Load balance sheet and income statement line items as a parent-child hierarchy."""
    columns = """company_id report_type sort_index batch_id item_id item_code item_name item_level parent_id
        parent_sort_index"""
    return _load(Workspace(spark, source_dir, **settings), "dim_report_item", columns)


def fact_cashflow_load(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Load ledger lines with their account numbers, overwriting each export's date range."""
    columns = """batch_id sheet_idx id company_id account_no posting_date voucher_date voucher_no description
        reciprocal_account partner_code debit_amount credit_amount debit_balance credit_balance"""
    return _load(Workspace(spark, source_dir, **settings), "fact_cashflow", columns)


def fact_inventory_outward_load(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Load sales lines, overwriting each export's date range."""
    columns = """batch_id id company_id posting_date voucher_no invoice_no invoice_date warehouse_code product_code
        partner_code currency exchange_rate outward_quantity outward_value"""
    return _load(
        Workspace(spark, source_dir, **settings), "fact_inventory_outward", columns
    )


def fact_inventory_inward_load(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Load purchase lines, overwriting each export's date range."""
    columns = """batch_id id company_id posting_date voucher_no invoice_no invoice_date warehouse_code product_code
        partner_code currency exchange_rate inward_quantity inward_value"""
    return _load(
        Workspace(spark, source_dir, **settings), "fact_inventory_inward", columns
    )


def fact_inventory_balance_load(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Load inventory snapshots, each overwriting the rows for the date in its title."""
    columns = "batch_id id company_id snapshot_date warehouse_code product_code ending_quantity ending_value"
    return _load(
        Workspace(spark, source_dir, **settings), "fact_inventory_balance", columns
    )


def fact_accounts_receivable_load(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Load the accounts receivable ledger, overwriting each export's date range."""
    columns = """batch_id id company_id posting_date voucher_no invoice_no invoice_date description partner_code
        reciprocal_account debit_amount credit_amount ending_debit_balance ending_credit_balance currency
        exchange_rate"""
    return _load(
        Workspace(spark, source_dir, **settings), "fact_accounts_receivable", columns
    )


def fact_accounts_payable_load(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Load the accounts payable ledger, overwriting each export's date range."""
    columns = """batch_id id company_id posting_date voucher_no invoice_no invoice_date description partner_code
        reciprocal_account debit_amount credit_amount ending_debit_balance ending_credit_balance currency
        exchange_rate"""
    return _load(
        Workspace(spark, source_dir, **settings), "fact_accounts_payable", columns
    )


def fact_income_statement_load(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Load income statements, each overwriting the rows for the month in its title."""
    columns = "batch_id row_no company_id month indicator_code indicator_name current_period_amount ytd_amount"
    return _load(
        Workspace(spark, source_dir, **settings), "fact_income_statement", columns
    )


def fact_balance_sheet_load(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Load balance sheets, each overwriting the rows for the month in its title."""
    columns = "batch_id row_no company_id reporting_date indicator_code ending_balance beginning_balance"
    return _load(
        Workspace(spark, source_dir, **settings), "fact_balance_sheet", columns
    )


def fact_business_plan_load(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Load monthly targets from the annual plan, using the configured ``plan_year`` as the year."""
    columns = "batch_id sheet_name row_no month company_id indicator_code target_amount"
    return _load(
        Workspace(spark, source_dir, **settings), "fact_business_plan", columns
    )


def fact_term_deposit_load(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Load term deposits, excluding subtotal rows."""
    columns = """company_id id batch_id passbook_no bank_code interest_rate term original_amount remaining_value
        deposit_date maturity_date settlement_date"""
    return _load(Workspace(spark, source_dir, **settings), "fact_term_deposit", columns)


def fact_loan_load(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Load loan contracts from the lower of the two tables in the source sheet."""
    columns = """company_id id batch_id bank_code contract_no total_credit_limit remaining_principal interest_rate
        disbursement_date maturity_date principal_payment_amount"""
    return _load(Workspace(spark, source_dir, **settings), "fact_loan", columns)


def fact_collateral_load(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Load collateral assets, deriving each asset's bank from its section of the sheet."""
    columns = """company_id row_id batch_id bank_code collateral_type appraised_value collateral_coefficient
        loan_value max_loan_amount"""
    return _load(Workspace(spark, source_dir, **settings), "fact_collateral", columns)


def fact_credit_limit_summary_load(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Load credit limits per bank, enriched from the summary sheet."""
    columns = """company_id id batch_id bank_code granted_limit principal_balance remaining_disbursement credit_limit
        limit_type interest_rate"""
    return _load(
        Workspace(spark, source_dir, **settings), "fact_credit_limit_summary", columns
    )
