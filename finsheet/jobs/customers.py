"""Alternatives to a full refresh of customer lists: upsert, schema evolution and SCD Type 2 history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from finsheet.config import Field
from finsheet.functions.sql import aliased_columns
from finsheet.functions.text import normalize_code
from finsheet.operators.ordered import before_each_row
from finsheet.plans.placement import LOAD_ORDER
from finsheet.plans.workspace import Workspace
from finsheet.sources.partitions import company_group

CUSTOMER_FEED = "dim_partner_khach_hang"

# Columns present only in newer customer lists: "no longer tracked", "edited on" and "credit days".
NEWER_FIELDS = (
    Field("Ngừng theo dõi", "inactive", "boolean", optional=True),
    Field("Ngày sửa", "edited_at", "timestamp", optional=True),
    Field("Số ngày được nợ", "credit_days", "bigint", optional=True),
)


def customer_upsert(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Upsert customer lists into ``customers`` by partner code, without deleting any customers.

    A list with duplicate codes is rejected entirely. Its duplicate records, and any record without a code, are
    written to ``customers_rejected_rows``.
    """
    workspace = Workspace(spark, source_dir, **settings)
    customers_df = _load_customer_feed(
        workspace,
        target_table="customers",
        load_mode="upsert",
        upsert_key=("partner_code",),
    )
    return customers_df.select(
        *"company_id partner_code partner_name address tax first_batch_id batch_id write_count".split()
    )


def customer_add_columns(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Append all customer lists to ``customer_details``, adding optional columns that older layouts lack."""
    workspace = Workspace(spark, source_dir, **settings)
    fields = workspace.config.feed(CUSTOMER_FEED).fields + NEWER_FIELDS
    customers_df = _load_customer_feed(
        workspace, target_table="customer_details", load_mode="append", fields=fields
    )
    return customers_df.select(
        *"batch_id row_no company_id partner_code inactive edited_at credit_days".split()
    )


def _load_customer_feed(workspace: Workspace, **overrides) -> DataFrame:
    feed = replace(workspace.config.feed(CUSTOMER_FEED), transform="none", **overrides)
    return workspace.with_feed(feed).load([feed.name]).read(feed.target_table)


def customer_history(spark: SparkSession, source_dir: str, **settings) -> DataFrame:
    """Write the SCD Type 2 table ``customer_history``, with one row per customer version and its validity period."""
    workspace = Workspace(spark, source_dir, **settings)
    customer_key = ["company_id", "partner_code"]
    with workspace.warehouse.transaction() as tx:
        archive = workspace.archive(tx)
        customers_df = tx.stage(
            archive.yields(CUSTOMER_FEED)
            .groupBy(
                "batch_id",
                *aliased_columns(partner_code=normalize_code("partner_code")),
            )
            .agg(
                *aliased_columns(
                    details="max_by(struct(partner_name, address, tax), row_no)"
                )
            )
        )
        snapshots_df = archive.batches.join(
            customers_df, "batch_id", "left_semi"
        ).select("company_id", *LOAD_ORDER)
        snapshots_df = before_each_row(
            snapshots_df, ["company_id"], LOAD_ORDER, tx.stage, list_no=("sum", "1")
        )
        changes_df = _detect_changes(
            customers_df.filter("partner_code IS NOT NULL").join(
                snapshots_df, "batch_id"
            )
        )
        changes_df = changes_df.join(snapshots_df, ["company_id", "list_no"])
        version_end = "struct(list_no, created_at, if(details IS NULL, 'removed', 'changed') AS kind)"
        versions_df = before_each_row(
            changes_df,
            customer_key,
            [desc("list_no")],
            tx.stage,
            ending=("min", version_end),
        )
        history_df = versions_df.filter("details IS NOT NULL").selectExpr(
            *customer_key,
            "batch_id AS from_batch_id",
            "details.*",
            "created_at AS valid_from",
            "ending.created_at AS valid_to",
            "ending.kind AS ended_by",
        )
        return tx.overwrite("customer_history", history_df, company_group(tx))


def _detect_changes(customers_df: DataFrame) -> DataFrame:
    """Detect customer inserts, updates and deletes (null ``details``) between consecutive snapshots.

    Each record is also emitted under the next ``list_no``, so a group-by can compare consecutive snapshots without
    a window over the customer's history.
    """
    stack_expr = "stack(2, list_no, details, NULL, list_no + 1, NULL, details) AS (list_no, details, previous)"
    return (
        customers_df.selectExpr("company_id", "partner_code", stack_expr)
        .groupBy("company_id", "partner_code", "list_no")
        .agg(
            *aliased_columns(
                details="first(details, true)", previous="first(previous, true)"
            )
        )
        .filter("details IS DISTINCT FROM previous")
        .drop("previous")
    )
