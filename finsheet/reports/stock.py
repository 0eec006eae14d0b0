"""Reports on stock: reconciliation, turnover and valuation."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from finsheet.functions.money import money, total
from finsheet.functions.sql import aliased_columns
from finsheet.functions.text import normalize_code
from finsheet.operators.lookup import enable_skew_join
from finsheet.plans.workspace import Workspace
from finsheet.session import union_all

# Indicator codes for cost of goods sold (income statement) and the stock turnover target (business plan).
COST_OF_SALES_CODE = "B02-DN_11"
TURNOVER_TARGET_CODE = "VQ_KHO"


def stock_roll_forward(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Reconcile each stock snapshot with the previous one plus purchases minus sales, per warehouse and product."""
    star = Workspace(spark, source_dir, **settings).star()
    key_exprs = [
        "company_id",
        f"{normalize_code('warehouse_code')} AS warehouse_code",
        f"{normalize_code('product_code')} AS product_code",
    ]
    stock, purchases, sales = star.tables(
        "fact_inventory_balance", "fact_inventory_inward", "fact_inventory_outward"
    )
    stock = stock.selectExpr(
        *key_exprs, "snapshot_date AS day", f"{money('ending_quantity')} AS held"
    )
    previous_date = "lag(day) OVER (PARTITION BY company_id ORDER BY day)"
    periods = stock.select("company_id", "day").distinct()
    periods = periods.selectExpr(
        "company_id", "day AS snapshot_date", f"{previous_date} AS opened"
    ).filter("opened IS NOT NULL")
    # A company's periods overlap only at their boundaries, so exploding to days turns the range join into an equi-join.
    calendar = periods.selectExpr(
        "*", "explode(sequence(0, datediff(snapshot_date, opened))) AS nth"
    )
    calendar = calendar.selectExpr(
        "company_id", "opened + nth AS day", "snapshot_date", "nth = 0 AS is_opening"
    )
    movements = [
        purchases.selectExpr(
            *key_exprs, "posting_date AS day", f"{money('inward_quantity')} AS bought"
        ),
        sales.selectExpr(
            *key_exprs, "posting_date AS day", f"{money('outward_quantity')} AS sold"
        ),
    ]
    aggs = aliased_columns(
        opening_quantity=total("if(is_opening, held, 0)"),
        bought=total("bought"),
        sold=total("sold"),
        closing_quantity=total("if(is_opening, 0, held)"),
    )
    return (
        union_all([stock.selectExpr("*", "true AS is_snapshot"), *movements])
        .groupBy("company_id", "day", "warehouse_code", "product_code", "is_snapshot")
        .agg(
            *aliased_columns(
                **{name: total(name) for name in ("held", "bought", "sold")}
            )
        )
        .join(enable_skew_join(calendar), ["company_id", "day"])
        .filter("warehouse_code IS NOT NULL AND (is_snapshot OR NOT is_opening)")
        .groupBy("company_id", "snapshot_date", "warehouse_code", "product_code")
        .agg(*aggs)
        .selectExpr(
            "*",
            f"{money('closing_quantity - opening_quantity - bought + sold')} AS unexplained",
        )
    )


def stock_turnover_vs_target(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Compare monthly stock turnover (cost of sales / average stock value) with the plan's target."""
    star = Workspace(spark, source_dir, **settings).star()
    stock, income, plan = star.tables(
        "fact_inventory_balance", "fact_income_statement", "fact_business_plan"
    )

    def aggregate_by_month(
        df: DataFrame, indicator_code: str, **aggs: str
    ) -> DataFrame:
        lines = df.filter(f"indicator_code = '{indicator_code}'")
        return lines.groupBy(
            "company_id", *aliased_columns(month="trunc(month, 'MM')")
        ).agg(*aliased_columns(**aggs))

    previous_snapshot = (
        "lag(struct(month, stock_value)) OVER (PARTITION BY company_id ORDER BY month)"
    )
    opening_value = (
        "if(previous.month = add_months(month, -1), previous.stock_value, stock_value)"
    )
    average_value = f"double(stock_value + {opening_value}) / 2"
    cost = aggregate_by_month(
        income, COST_OF_SALES_CODE, cost_of_sales=money("sum(current_period_amount)")
    )
    target = aggregate_by_month(
        plan, TURNOVER_TARGET_CODE, target_turnover=money("sum(target_amount)")
    )
    return (
        stock.groupBy("company_id", "snapshot_date")
        .agg(*aliased_columns(value=total("ending_value")))
        .groupBy("company_id", *aliased_columns(month="trunc(snapshot_date, 'MM')"))
        .agg(*aliased_columns(stock_value="max_by(value, snapshot_date)"))
        .selectExpr("*", f"{previous_snapshot} AS previous")
        .join(cost, ["company_id", "month"], "left")
        .join(target, ["company_id", "month"], "left")
        .selectExpr(
            *["company_id", "month", "stock_value", "cost_of_sales"],
            f"if({average_value} > 0, double(cost_of_sales) / ({average_value}), NULL) AS turnover",
            "target_turnover",
        )
    )


def moving_average_cost(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Return each product's closing quantity and moving average unit cost for every day with purchases or sales.

    Stock is floored at 0, so it equals the running net quantity minus its running minimum, if that is negative.
    Movements are first aggregated to one row per product and day, regardless of the number of ledger lines.
    """
    star = Workspace(spark, source_dir, **settings).star()
    key_exprs = [
        "company_id",
        f"{normalize_code('product_code')} AS product_code",
        "posting_date",
    ]
    purchases, sales = star.tables("fact_inventory_inward", "fact_inventory_outward")
    purchases = purchases.selectExpr(
        *key_exprs, f"{money('inward_quantity')} AS bought", "inward_value"
    )
    sales = sales.selectExpr(*key_exprs, f"{money('outward_quantity')} AS sold")
    product_window = (
        "OVER (PARTITION BY company_id, product_code ORDER BY posting_date)"
    )
    daily_stock = (
        union_all(
            [
                purchases.filter("bought > 0 AND inward_value >= 0"),
                sales.filter("sold > 0"),
            ]
        )
        .filter("posting_date IS NOT NULL")
        .groupBy("company_id", "product_code", "posting_date")
        .agg(
            *aliased_columns(
                bought=total("bought"), sold=total("sold"), paid=total("inward_value")
            )
        )
        .repartition("company_id", "product_code")
        .selectExpr("*", f"{money(f'sum(bought - sold) {product_window}')} AS net")
        .selectExpr(
            "*",
            f"{money(f'net - least(min(net) {product_window}, 0)')} AS closing_quantity",
        )
    )
    opening_qty = f"double(coalesce(lag(closing_quantity) {product_window}, 0))"
    return _with_unit_cost(
        daily_stock.selectExpr(
            *[
                "company_id",
                "product_code",
                "posting_date",
                "bought",
                "sold",
                "closing_quantity",
            ],
            f"""named_struct('is_first', row_number() {product_window} = 1, 'opening', {opening_qty},
                'bought', double(bought), 'paid', double(paid)) AS step""",
        )
    )


def _with_unit_cost(daily_stock: DataFrame) -> DataFrame:
    """Add the moving average ``unit_cost``. The input must be partitioned by company and product.

    Each cost depends on the previous one, so rows are streamed in sorted order with that cost as the only state.
    """

    def compute_unit_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cost = None
        for batch in batches:
            costs = []
            for is_first, opening_qty, purchase_qty, purchase_value in zip(
                *(field.to_pylist() for field in batch["step"].flatten())
            ):
                if is_first:
                    cost = None
                if purchase_qty:
                    cost = (opening_qty * (cost or 0.0) + purchase_value) / (
                        opening_qty + purchase_qty
                    )
                costs.append(cost)
            yield batch.drop_columns("step").append_column(
                "unit_cost", pa.array(costs, pa.float64())
            )

    sorted_stock = daily_stock.sortWithinPartitions(
        "company_id", "product_code", "posting_date"
    )
    return sorted_stock.mapInArrow(
        compute_unit_costs, daily_stock.drop("step").schema.add("unit_cost", "double")
    )
