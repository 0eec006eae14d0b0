"""Reports on sales, receivables and partner balances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession

from finsheet.functions.money import money, total
from finsheet.functions.sql import case_when, literal, aliased_columns
from finsheet.functions.text import normalize_code
from finsheet.operators.lookup import enable_skew_join
from finsheet.plans.workspace import Workspace
from finsheet.session import union_all

DEFAULT_AGING_DATE = date(2026, 6, 30)

# Aging buckets, oldest first, mapped to their minimum age in days.
AGING_BUCKETS = {"days_over_90": 91, "days_61_90": 61, "days_31_60": 31, "days_0_30": 0}

_PARTNER_KEY = ["company_id", "partner_code"]
_SALES_VALUE = money("outward_value")


def _group_by_partner(df: DataFrame) -> GroupedData:
    return df.filter("partner_code IS NOT NULL").groupBy(
        "company_id", *aliased_columns(partner_code=normalize_code("partner_code"))
    )


def _with_partner_attribute(
    df: DataFrame, partners: DataFrame, column: str
) -> DataFrame:
    """Left-join ``column`` from the partner dimension, deduplicating partner codes by highest ``row_no``."""
    return df.join(
        _group_by_partner(partners).agg(
            *aliased_columns(**{column: f"max_by({column}, row_no)"})
        ),
        _PARTNER_KEY,
        "left",
    )


def sales_by_category(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Return line count, voucher count and revenue per month and product category, with an '(all)' rollup."""
    star = Workspace(spark, source_dir, **settings).star()
    sales, products = star.tables("fact_inventory_outward", "dim_product")
    first_category = aliased_columns(
        category="min_by(product_category, struct(sheet_idx, row_no))"
    )
    categories = products.groupBy(
        "company_id", *aliased_columns(product_code=normalize_code("product_code"))
    ).agg(*first_category)
    return (
        sales.filter("posting_date IS NOT NULL")
        .selectExpr(
            "company_id",
            "trunc(posting_date, 'MM') AS month",
            f"{normalize_code('product_code')} AS product_code",
            f"{normalize_code('voucher_no')} AS voucher_no",
            f"{_SALES_VALUE} AS value",
        )
        .join(enable_skew_join(categories), ["company_id", "product_code"], "left")
        .selectExpr(
            "*",
            "explode(array(coalesce(category, '(unknown)'), '(all)')) AS product_category",
        )
        .groupBy("company_id", "month", "product_category")
        .agg(
            *aliased_columns(
                line_count="count(*)",
                voucher_count="count(DISTINCT voucher_no)",
                revenue=total("value"),
            )
        )
    )


def top_customers(
    spark: SparkSession, source_dir: str, top: int = 10, **settings
) -> DataFrame:
    """Return each company's top customers by revenue, with their share of company revenue."""
    star = Workspace(spark, source_dir, **settings).star()
    sales, partners = star.tables("fact_inventory_outward", "dim_partner")
    customer_totals = _group_by_partner(sales).agg(
        *aliased_columns(revenue=total(_SALES_VALUE))
    )
    company_totals = customer_totals.groupBy("company_id").agg(
        *aliased_columns(company_revenue="sum(revenue)")
    )
    rank_no = "row_number() OVER (PARTITION BY company_id ORDER BY revenue DESC, partner_code)"
    top_ranked = customer_totals.selectExpr("*", f"{rank_no} AS rank_no").filter(
        f"rank_no <= {int(top)}"
    )
    return _with_partner_attribute(
        top_ranked.join(company_totals, "company_id"), partners, "partner_name"
    ).selectExpr(
        *["company_id", "rank_no", "partner_code", "partner_name", "revenue"],
        "if(company_revenue > 0, double(revenue) / double(company_revenue), NULL) AS revenue_share",
    )


def receivable_aging(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AGING_DATE, **settings
) -> DataFrame:
    """Return each customer's outstanding balance by aging bucket, applying payments to the oldest charges first.

    FIFO allocation depends only on the bucket totals, so one aggregation replaces row-by-row processing.
    """
    ledger = (
        Workspace(spark, source_dir, **settings)
        .star()
        .table("fact_accounts_receivable")
    )
    age = f"datediff({literal(as_of)}, posting_date)"
    lines = ledger.filter(f"{age} >= 0").selectExpr(
        *_PARTNER_KEY,
        "debit_amount - credit_amount AS net",
        f"{case_when((f'{age} >= {min_age}', literal(bucket)) for bucket, min_age in AGING_BUCKETS.items())} AS band",
    )
    charges = {
        bucket: total(f"if(net > 0 AND band = '{bucket}', net, 0)")
        for bucket in AGING_BUCKETS
    }
    outstanding, unapplied = [], "paid"
    for bucket in AGING_BUCKETS:
        outstanding.append(
            f"{money(f'greatest({bucket} - greatest({unapplied}, 0), 0)')} AS {bucket}"
        )
        unapplied += f" - {bucket}"
    totals = _group_by_partner(lines).agg(
        *aliased_columns(**charges, paid=total("if(net < 0, -net, 0)"))
    )
    return totals.selectExpr(
        *_PARTNER_KEY,
        *reversed(outstanding),
        f"{money(f'greatest({unapplied}, 0)')} AS unapplied",
    )


def partner_net_position(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Return the net position (receivables minus payables) per company and partner."""
    star = Workspace(spark, source_dir, **settings).star()
    receivables, payables, partners = star.tables(
        "fact_accounts_receivable", "fact_accounts_payable", "dim_partner"
    )
    entries = union_all(
        [
            receivables.selectExpr(
                *_PARTNER_KEY, "debit_amount - credit_amount AS receivable"
            ),
            payables.selectExpr(
                *_PARTNER_KEY, "credit_amount - debit_amount AS payable"
            ),
        ]
    )
    positions = _group_by_partner(entries).agg(
        *aliased_columns(receivable=total("receivable"), payable=total("payable"))
    )
    return _with_partner_attribute(positions, partners, "partner_group").selectExpr(
        *_PARTNER_KEY,
        "partner_group",
        "receivable",
        "payable",
        f"{money('receivable - payable')} AS net_position",
    )


def invoice_reconciliation(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Reconcile sales vouchers with receivables ledger charges. A difference under one currency unit is a match."""
    star = Workspace(spark, source_dir, **settings).star()
    sales, receivables = star.tables(
        "fact_inventory_outward", "fact_accounts_receivable"
    )
    charges = receivables.filter("voucher_no IS NOT NULL AND debit_amount != 0")
    sources = [
        sales.selectExpr(
            "company_id", "voucher_no", f"coalesce({_SALES_VALUE}, 0) AS sold"
        ),
        charges.selectExpr("company_id", "voucher_no", "debit_amount AS charged"),
    ]
    match_rules = [
        ("charged_value IS NULL", "'sales_only'"),
        ("sales_value IS NULL", "'ledger_only'"),
        ("abs(sales_value - charged_value) < 1", "'matched'"),
    ]
    return (
        union_all(sources)
        .groupBy(
            "company_id", *aliased_columns(voucher_no=normalize_code("voucher_no"))
        )
        .agg(
            *aliased_columns(
                sales_value=money("sum(sold)"), charged_value=money("sum(charged)")
            )
        )
        .selectExpr(
            "*", f"{case_when(match_rules, literal('amount_differs'))} AS verdict"
        )
    )
