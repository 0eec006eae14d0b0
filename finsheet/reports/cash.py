"""Reports on the account ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finsheet.functions.money import money, total
from finsheet.functions.sql import aliased_columns
from finsheet.functions.text import normalize_code, trim
from finsheet.operators.lookup import enable_skew_join
from finsheet.plans.workspace import Workspace
from finsheet.session import materialize, union_all

# Account code prefix for cash held at banks.
BANK_ACCOUNT_PREFIX = "112"


def _aggregate_movements(ledger_df: DataFrame, *group_cols) -> DataFrame:
    agg_exprs = aliased_columns(
        line_count="count(*)",
        debit_total=total("debit_amount"),
        credit_total=total("credit_amount"),
    )
    return ledger_df.groupBy("company_id", "account_no", *group_cols).agg(*agg_exprs)


def monthly_cash_movement(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Return cash inflows and outflows per account and month, with the cumulative net movement."""
    ledger_df = Workspace(spark, source_dir, **settings).star().table("fact_cashflow")
    ledger_df = ledger_df.filter("posting_date IS NOT NULL AND account_no IS NOT NULL")
    running_total = (
        "sum(net_movement) OVER (PARTITION BY company_id, account_no ORDER BY month)"
    )
    return (
        _aggregate_movements(
            ledger_df, *aliased_columns(month="trunc(posting_date, 'MM')")
        )
        .selectExpr("*", f"{money('debit_total - credit_total')} AS net_movement")
        .selectExpr("*", f"{money(running_total)} AS cumulative_net")
    )


def bank_cash_position(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Return the latest reported balance of each bank ledger account, with its bank account number and bank code."""
    star = Workspace(spark, source_dir, **settings).star()
    ledger_df, accounts_df, bank_accounts_df = star.tables(
        "fact_cashflow", "dim_account", "dim_account_number"
    )
    balance = money("coalesce(debit_balance, 0) - coalesce(credit_balance, 0)")
    grouped_accounts = accounts_df.groupBy(
        "company_id", *aliased_columns(account_no=normalize_code("account_no"))
    )
    grouped_bank_accounts = bank_accounts_df.groupBy(
        "company_id", *aliased_columns(account_bank=trim("account_bank"))
    )
    return (
        ledger_df.filter(
            f"posting_date IS NOT NULL AND startswith(account_no, '{BANK_ACCOUNT_PREFIX}')"
        )
        .groupBy("company_id", "account_no")
        .agg(
            *aliased_columns(
                last=f"max(struct(posting_date AS as_of_date, sheet_idx, id, {balance} AS balance))"
            )
        )
        .join(
            grouped_accounts.agg(
                *aliased_columns(account_bank="max_by(account_bank, row_no)")
            ),
            ["company_id", "account_no"],
            "left",
        )
        .join(
            grouped_bank_accounts.agg(
                *aliased_columns(bank_code="max_by(bank_code, row_no)")
            ),
            ["company_id", "account_bank"],
            "left",
        )
        .select(
            "company_id",
            "account_no",
            "last.as_of_date",
            "last.balance",
            "account_bank",
            "bank_code",
        )
    )


def account_tree_totals(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Roll up ledger movements through the chart of accounts, where a parent's code prefixes its sub-account codes.

    Each code is truncated to every code length in its company's chart, turning the prefix match into an equi-join.
    """
    star = Workspace(spark, source_dir, **settings).star()
    ledger_df, accounts_df = star.tables("fact_cashflow", "dim_account")
    accounts_df = accounts_df.filter("account_no IS NOT NULL").selectExpr(
        "company_id", f"{normalize_code('account_no')} AS account_no"
    )
    accounts_df = materialize(accounts_df.distinct())
    code_lengths_df = accounts_df.groupBy("company_id").agg(
        *aliased_columns(lengths="collect_set(length(account_no))")
    )
    codes_df = union_all(
        [
            _aggregate_movements(ledger_df),
            accounts_df.selectExpr("*", "true AS in_chart"),
        ]
    )
    prefixes = "transform(filter(lengths, n -> n <= length(code)), n -> left(code, n))"
    hierarchy_df = (
        codes_df.withColumnRenamed("account_no", "code")
        .join(enable_skew_join(code_lengths_df), "company_id")
        .selectExpr("*", f"explode({prefixes}) AS account_no")
        .join(accounts_df, accounts_df.columns, "left_semi")
    )
    # Movements roll up to every ancestor account, while each chart account takes its nearest ancestor as its parent.
    agg_exprs = aliased_columns(
        parent_account="max(if(in_chart AND account_no != code, account_no, NULL))",
        line_count="coalesce(sum(line_count), 0)",
        debit_total=total("debit_total"),
        credit_total=total("credit_total"),
    )
    return hierarchy_df.groupBy(
        "company_id", *aliased_columns(account_no="if(in_chart, code, account_no)")
    ).agg(*agg_exprs)
