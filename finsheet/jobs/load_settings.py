"""Loads under a delete condition, and under a choice of surrogate keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from finsheet.functions.sql import literal
from finsheet.plans.workspace import Workspace
from finsheet.session import union_all

DELETE_CONDITIONS = {
    "fact_inventory_outward": "coalesce(posting_date, invoice_date) BETWEEN {min_date} AND {max_date}",
    "fact_inventory_inward": "posting_date BETWEEN DATE'2026-06-01' AND DATE'2026-06-30'",
}
# Dimensions with a configurable surrogate key strategy, mapped to their business code columns.
DIMENSION_CODE_COLUMNS = {
    "dim_partner": "partner_code",
    "dim_report_item": "item_id",
    "dim_warehouse": "warehouse_code",
}


def delete_condition_load(
    spark: SparkSession,
    source_dir: str,
    conditions: Mapping[str, str] = DELETE_CONDITIONS,
    **settings,
) -> DataFrame:
    """Load sales and purchases into ``<table>_by_condition``, deleting matching rows before inserting each batch.

    ``conditions`` provides the ``delete_condition`` for feeds that have none configured. Rows where it evaluates
    to false or null are retained. Deleted and inserted row counts per batch are written to
    ``condition_load_counts``. Returns the rows of the loaded tables.
    """
    workspace = Workspace(spark, source_dir, **settings)
    for feed in map(workspace.config.feed, conditions):
        condition = feed.delete_condition or conditions[feed.name]
        table = f"{feed.target_table}_by_condition"
        workspace = workspace.with_feed(
            replace(
                feed,
                target_table=table,
                load_mode="condition",
                delete_condition=condition,
            )
        )
    snapshot = workspace.load(conditions)
    lines = union_all(
        snapshot.read(workspace.config.feed(name).target_table) for name in conditions
    )
    return lines.select(
        *"batch_id id company_id feed posting_date invoice_date voucher_no product_code".split()
    )


def key_restart_load(
    spark: SparkSession,
    source_dir: str,
    restart: Iterable[str] = ("dim_partner", "dim_report_item"),
    **settings,
) -> DataFrame:
    """Load partners, report items and warehouses, and return each row's surrogate key, lineage and business code.

    Tables in ``restart`` reset each company's key sequence to 1 on every overwrite. Other tables never reuse a key.
    """
    workspace = Workspace(spark, source_dir, **settings)
    restart = set(restart)
    config = workspace.config
    for table in DIMENSION_CODE_COLUMNS:
        config = config.with_table(
            table, surrogate_key="restart" if table in restart else "continue"
        )
    snapshot = workspace.with_config(config).load(
        feed.name
        for feed in config.feeds
        if feed.target_table in DIMENSION_CODE_COLUMNS
    )
    return union_all(
        snapshot.read(table).selectExpr(
            "company_id",
            f"{literal(table)} AS target_table",
            "row_key",
            "batch_id",
            "row_no",
            f"{code_column} AS code",
        )
        for table, code_column in DIMENSION_CODE_COLUMNS.items()
    )
