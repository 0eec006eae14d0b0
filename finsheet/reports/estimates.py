"""Approximate statistics and forecasts for the stored cash ledger, using sketches and sums mergeable across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finsheet.functions.sketches import distinct_estimate, distinct_sketch
from finsheet.functions.sql import aliased_columns
from finsheet.functions.text import normalize_code, trim
from finsheet.plans.workspace import Workspace

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 1000

# At or above this threshold, a double may not distinguish all amounts with two decimal places.
MAX_EXACT_IN_DOUBLE = 10**13

MIN_DAYS_FOR_TREND = 14
FORECAST_DAYS = 30


def approx_active_partners(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Estimate each company's monthly and cumulative distinct partner counts."""
    cumulative_sketch = (
        "hll_union_agg(partners) OVER (PARTITION BY company_id ORDER BY month)"
    )
    return (
        Workspace(spark, source_dir, **settings)
        .input("stored_ledger")
        .filter("posting_date IS NOT NULL AND partner_code IS NOT NULL")
        .selectExpr(
            "company_id",
            "trunc(posting_date, 'MM') AS month",
            f"{normalize_code('partner_code')} AS partner",
        )
        .groupBy("company_id", "month")
        .agg(
            *aliased_columns(line_count="count(*)", partners=distinct_sketch("partner"))
        )
        .selectExpr(
            *["company_id", "month", "line_count"],
            f"{distinct_estimate('partners')} AS month_partners",
            f"{distinct_estimate(cumulative_sketch)} AS partners_to_date",
        )
    )


def approx_payment_quantiles(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Estimate payment quantiles per counter account, with a rank error of at most 0.1 percent."""
    group_cols = ["company_id", "reciprocal_account"]
    payments_df = (
        Workspace(spark, source_dir, **settings)
        .input("stored_ledger")
        .filter("credit_amount > 0")
        .selectExpr(
            "company_id",
            f"coalesce({trim('reciprocal_account')}, '') AS reciprocal_account",
            "credit_amount",
        )
    )
    quantiles_expr = f"percentile_approx(double(credit_amount), array{tuple(QUANTILES.values())}, {QUANTILE_ACCURACY})"
    quantiles_df = payments_df.groupBy(*group_cols).agg(
        *aliased_columns(
            payment_count="count(*)", max_amount="max(credit_amount)", q=quantiles_expr
        )
    )
    # The sketch uses doubles, so map estimates for the rare very large payments back to an exact decimal amount.
    large_payments = payments_df.filter(
        f"credit_amount >= {MAX_EXACT_IN_DOUBLE}"
    ).groupBy(*group_cols, *aliased_columns(near="double(credit_amount)"))
    large_payments = large_payments.agg(*aliased_columns(exact="min(credit_amount)"))
    for index, name in enumerate(QUANTILES):
        quantiles_df = (
            quantiles_df.selectExpr("*", f"q[{index}] AS near")
            .join(large_payments, [*group_cols, "near"], "left")
            .selectExpr(
                "* EXCEPT (near, exact)",
                f"coalesce(exact, try_cast(near AS decimal(18,2))) AS {name}",
            )
        )
    return quantiles_df.drop("q")


def cash_receipt_forecast(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Fit a linear trend to each company's daily receipts and write it to ``receipt_trends`` with a 30-day forecast total.

    Days without entries contribute zero to the sums of y and x * y, so least squares needs no date gap filling.
    """
    workspace = Workspace(spark, source_dir, **settings)
    agg_exprs = aliased_columns(
        last_date="max(posting_date)",
        day_count="datediff(max(posting_date), min(posting_date)) + 1",
        twice_middle="unix_date(min(posting_date)) + unix_date(max(posting_date))",
        cents="sum(cents)",
        day_cents="sum(unix_date(posting_date) * cents)",
    )
    sum_cross_deviations = "double(2 * day_cents - twice_middle * cents) / 200"
    trends_df = (
        workspace.input("stored_ledger")
        .filter("posting_date IS NOT NULL")
        .selectExpr(
            "company_id",
            "posting_date",
            "CAST(coalesce(debit_amount, 0) * 100 AS decimal(18,0)) AS cents",
        )
        .groupBy("company_id")
        .agg(*agg_exprs)
        .filter(f"day_count >= {MIN_DAYS_FOR_TREND}")
        .selectExpr(
            "*",
            f"{sum_cross_deviations} / ((pow(day_count, 3) - day_count) / 12) AS slope",
        )
        .selectExpr("*", "double(cents) / 100 / day_count AS mean")
        .selectExpr(
            *["company_id", "last_date", "day_count"],
            "mean - slope * (day_count - 1) / 2 AS intercept",
            "slope",
            f"{FORECAST_DAYS} * (mean + slope * (day_count + {FORECAST_DAYS}) / 2) AS forecast_{FORECAST_DAYS}_days",
        )
    )
    with workspace.warehouse.transaction() as tx:
        return tx.overwrite("receipt_trends", trends_df)
