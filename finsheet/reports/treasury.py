"""Reports on credit limits, loans, collateral and deposits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finsheet.functions.money import money, total
from finsheet.functions.sql import literal, aliased_columns
from finsheet.functions.text import normalize_code
from finsheet.plans.workspace import Workspace
from finsheet.session import union_all
from finsheet.transforms.credit import SUMMARY_FIGURES, parse_limit_sections

DEFAULT_FIRST_MONTH = date(2026, 7, 1)

# Exposure report metrics, mapped to the source table and column to sum.
EXPOSURES = {
    "granted_limit": ("fact_credit_limit_summary", "granted_limit"),
    "loan_principal": ("fact_loan", "remaining_principal"),
    "collateral_value": ("fact_collateral", "loan_value"),
    "deposit_value": ("fact_term_deposit", "remaining_value"),
}


def credit_limit_sections(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Return the short-term and long-term limits per bank from the summary sheet of every usable credit report."""
    archive = Workspace(spark, source_dir, **settings).archive()
    feed = archive.config.feed("fact_credit_limit_summary")
    return (
        parse_limit_sections(archive.sheet_rows.filter(f"feed = {literal(feed.name)}"))
        .join(archive.admitted([feed]), "batch_id", "left_semi")
        .selectExpr(
            "batch_id",
            "bank_name",
            "limit_type",
            "company_id",
            "row_no AS first_row_no",
            *SUMMARY_FIGURES,
        )
    )


def bank_exposure(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Sum limits, loans, collateral and deposits per bank, with limit utilization and collateral coverage ratios."""
    star = Workspace(spark, source_dir, **settings).star()
    tables = star.tables(*(name for name, _ in EXPOSURES.values()))
    amounts = union_all(
        table.selectExpr("company_id", "bank_code", f"{column} AS {metric}")
        for table, (metric, (_, column)) in zip(tables, EXPOSURES.items())
    )
    return (
        amounts.filter("bank_code IS NOT NULL")
        .groupBy("company_id", *aliased_columns(bank_code=normalize_code("bank_code")))
        .agg(*aliased_columns(**{metric: total(metric) for metric in EXPOSURES}))
        .selectExpr(
            "*",
            "if(granted_limit > 0, double(loan_principal) / double(granted_limit), NULL) AS limit_used",
            "if(loan_principal > 0, double(collateral_value) / double(loan_principal), NULL) AS collateral_cover",
        )
    )


def maturity_ladder(
    spark: SparkSession,
    source_dir: str,
    first_month: date = DEFAULT_FIRST_MONTH,
    **settings,
) -> DataFrame:
    """Compare loans and open deposits by maturity month. Overdue amounts are assigned to ``first_month``."""
    star = Workspace(spark, source_dir, **settings).star()
    loans, deposits = star.tables("fact_loan", "fact_term_deposit")
    loans = loans.select("company_id", "maturity_date", "remaining_principal")
    deposits = deposits.filter("settlement_date IS NULL")
    cumulative_flow = "sum(net_flow) OVER (PARTITION BY company_id ORDER BY due_month)"
    return (
        union_all(
            [loans, deposits.select("company_id", "maturity_date", "remaining_value")]
        )
        .filter("maturity_date IS NOT NULL")
        .groupBy(
            "company_id",
            *aliased_columns(
                due_month=f"trunc(greatest(maturity_date, {literal(first_month)}), 'MM')"
            ),
        )
        .agg(
            *aliased_columns(
                loans_due=total("remaining_principal"),
                deposits_due=total("remaining_value"),
            )
        )
        .selectExpr("*", f"{money('deposits_due - loans_due')} AS net_flow")
        .selectExpr("*", f"{money(cumulative_flow)} AS cumulative_flow")
    )
