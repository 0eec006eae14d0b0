"""Example of adding a custom feed with a configuration entry and a named transform, without changing the loader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finsheet.config import Feed
from finsheet.functions.sql import aliased_columns, with_sql_columns
from finsheet.functions.text import normalize_code
from finsheet.operators.lookup import enable_skew_join
from finsheet.operators.sheets import cast_fields
from finsheet.plans.tables import get_required_feeds
from finsheet.plans.workspace import Workspace
from finsheet.transforms import Context, transform

SALES_FEED = "fact_inventory_outward"
PRICE_FIELDS = (
    "posting_date",
    "voucher_no",
    "product_code",
    "outward_quantity",
    "outward_value",
)


def backfill_feed(workspace: Workspace, feed: Feed, archived_for: str) -> DataFrame:
    """Backfill a new feed from an existing feed's archived workbooks and return its target table.

    The lookup tables that its transform depends on are refreshed first.
    """
    workspace = workspace.with_feed(feed)
    with workspace.warehouse.transaction() as tx:
        if lookup_feeds := [
            name
            for name in get_required_feeds(workspace.config, feed.target_table)
            if name != feed.name
        ]:
            workspace.load_within(tx, lookup_feeds)
        workspace.load_within(
            tx, [feed.name], workspace.archive(tx).read_as(feed.name, archived_for)
        )
        return tx.read(feed.target_table)


@transform(
    "unit_prices",
    adds={
        "unit_of_measure": "string",
        "product_category": "string",
        "unit_price": "decimal(18,2)",
    },
    looks_up=("dim_product",),
)
def unit_prices(records: DataFrame, context: Context) -> DataFrame:
    """Compute each sales line's unit price and join its unit of measure and category from the product dimension."""
    first_product = aliased_columns(
        product="min_by(struct(unit_of_measure, product_category), struct(sheet_idx, row_no))"
    )
    grouped_products = context.lookup("dim_product").groupBy(
        "company_id", *aliased_columns(product_code=normalize_code("product_code"))
    )
    sales_df = cast_fields(records, context.feed.fields)
    sales_df = sales_df.filter(
        "voucher_no IS NOT NULL AND product_code IS NOT NULL AND outward_quantity > 0"
    )
    return (
        with_sql_columns(
            sales_df,
            product_code=normalize_code("product_code"),
            unit_price="try_divide(outward_value, outward_quantity)",
        )
        .join(
            enable_skew_join(grouped_products.agg(*first_product)),
            ["company_id", "product_code"],
            "left",
        )
        .select("*", "product.*")
    )


def custom_transform_feed(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Add and backfill the ``sales_prices`` feed, which applies the ``unit_prices`` transform to sales exports."""
    workspace = Workspace(spark, source_dir, **settings)
    sales_feed = workspace.config.feed(SALES_FEED)
    feed = Feed(
        name="sales_prices",
        file_pattern=sales_feed.file_pattern,
        target_table="fact_sales_price",
        sheets=sales_feed.sheets,
        fields=tuple(
            field for field in sales_feed.fields if field.target_column in PRICE_FIELDS
        ),
        load_mode="range",
        transform="unit_prices",
    )
    prices_df = backfill_feed(workspace, feed, archived_for=SALES_FEED)
    derived_columns = ["unit_of_measure", "product_category", "unit_price"]
    return prices_df.select(
        "batch_id", "row_no", "company_id", *PRICE_FIELDS, *derived_columns
    )
