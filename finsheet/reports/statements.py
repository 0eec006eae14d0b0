"""Reports on financial statements, their line item hierarchies, and the business plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finsheet.functions.money import money, total
from finsheet.functions.sql import aliased_columns
from finsheet.plans.workspace import Workspace
from finsheet.session import union_all
from finsheet.sources.partitions import company_group
from finsheet.transforms.statements import BALANCE_SHEET, INCOME_STATEMENT, TREE_LEVELS


def report_item_lines(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Return the line items of every archived statement, excluding repeated headers, notes and signatures."""
    archive = Workspace(spark, source_dir, **settings).archive()
    lines = union_all(
        archive.yields(feed.name) for feed in archive.tables["dim_report_item"].feeds
    )
    return lines.select(
        "batch_id",
        "sort_index",
        "company_id",
        "report_type",
        "row_no",
        "item_code",
        "item_name",
    )


def report_item_ancestors(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Write the ``report_item_ancestors`` closure table, pairing each line item with itself and its ancestors."""
    workspace = Workspace(spark, source_dir, **settings)
    tree_key = ["company_id", "report_type"]
    node = "struct(sort_index AS ancestor_sort_index, item_id AS ancestor_id, parent_sort_index AS next)"
    with workspace.warehouse.transaction() as tx:
        items = workspace.star().table("dim_report_item")
        items = tx.stage(
            items.select(*tree_key, "sort_index", "item_id", "parent_sort_index")
        )
        parents = items.selectExpr(*tree_key, "sort_index AS next", f"{node} AS parent")
        paths = items.selectExpr(
            *tree_key,
            "sort_index",
            "item_id",
            f"array({node}) AS path",
            "parent_sort_index AS next",
        )
        for _ in range(TREE_LEVELS - 1):
            paths = paths.join(parents, [*tree_key, "next"], "left").selectExpr(
                *tree_key,
                "sort_index",
                "item_id",
                "array_append(path, parent) AS path",
                "parent.next",
            )
        pairs = paths.selectExpr(
            "*", "posexplode(array_compact(path)) AS (distance, ancestor)"
        ).selectExpr(
            *[
                *tree_key,
                "sort_index",
                "ancestor.ancestor_sort_index",
                "item_id",
                "ancestor.ancestor_id",
                "distance",
            ],
            "ancestor.next IS NULL AS is_root",
        )
        return tx.overwrite("report_item_ancestors", pairs, company_group(tx))


def balance_sheet_tree_check(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Compare each parent item on the balance sheet with the sum of its direct children."""
    star = Workspace(spark, source_dir, **settings).star()
    items, lines = star.tables("dim_report_item", "fact_balance_sheet")
    edges = items.filter(f"report_type = '{BALANCE_SHEET}' AND parent_id IS NOT NULL")
    unpivot_expr = (
        "stack(2, parent_id, false, item_id, true) AS (indicator_code, is_child)"
    )
    members = edges.selectExpr("company_id", "parent_id", unpivot_expr).distinct()
    aggs = aliased_columns(
        stated_balance=money("sum(if(is_child, NULL, value))"),
        child_count="count_if(is_child)",
        children_balance=total("if(is_child, value, 0)"),
    )
    return (
        lines.groupBy("company_id", "reporting_date", "indicator_code")
        .agg(*aliased_columns(value=total("ending_balance")))
        .join(members, ["company_id", "indicator_code"])
        .groupBy("company_id", "reporting_date", "parent_id")
        .agg(*aggs)
        .filter("stated_balance IS NOT NULL")
        .selectExpr("*", f"{money('stated_balance - children_balance')} AS difference")
    )


def plan_vs_actual(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Compare income statement actuals with the plan, monthly and year to date. Plan codes are zero-padded to match."""
    star = Workspace(spark, source_dir, **settings).star()
    prefix = f"{INCOME_STATEMENT}_"
    padded_code = f"if(length(indicator_code) = {len(prefix) + 1}, '{prefix}0' || right(indicator_code, 1), indicator_code)"
    plan, actual = star.tables("fact_business_plan", "fact_income_statement")
    plan = plan.filter(f"startswith(indicator_code, '{prefix}')")
    sources = [
        plan.selectExpr(
            "company_id", f"{padded_code} AS indicator_code", "month", "target_amount"
        ),
        actual.select("company_id", "indicator_code", "month", "current_period_amount"),
    ]
    ytd_window = (
        "OVER (PARTITION BY company_id, indicator_code, year(month) ORDER BY month)"
    )
    return (
        union_all(sources)
        .groupBy(
            "company_id", "indicator_code", *aliased_columns(month="trunc(month, 'MM')")
        )
        .agg(
            *aliased_columns(
                plan_amount=money("sum(target_amount)"),
                actual_amount=money("sum(current_period_amount)"),
            )
        )
        .selectExpr(
            "*",
            f"{money('actual_amount - plan_amount')} AS variance",
            *[
                f"{money(f'coalesce(sum({scenario}_amount) {ytd_window}, 0)')} AS {scenario}_ytd"
                for scenario in ("plan", "actual")
            ],
        )
    )
