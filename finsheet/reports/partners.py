"""Entity resolution across the partner lists of all companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finsheet.functions.sql import aliased_columns, with_sql_columns
from finsheet.functions.text import normalize_nfc, normalize_text, trim
from finsheet.operators.components import connected_components
from finsheet.operators.lookup import Lookup
from finsheet.operators.similarity import find_similar_pairs
from finsheet.plans.workspace import Workspace
from finsheet.session import materialize

_ROW_KEY = ["batch_id", "row_no"]


def _with_name_key(partners: DataFrame) -> DataFrame:
    return with_sql_columns(
        partners.withColumn("name", normalize_nfc("partner_name")),
        name=normalize_text("name"),
    )


def partner_identity_groups(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Group partner rows that are transitively linked by matching tax codes or names."""
    return assign_identity_groups(
        Workspace(spark, source_dir, **settings).star().table("dim_partner")
    )


def assign_identity_groups(partners: DataFrame) -> DataFrame:
    """Return each partner row with the first row key, size and company count of its identity group.

    Tax codes and names are the graph's nodes and rows are its edges, so a name shared by all companies is one node.
    """
    id_columns = [*_ROW_KEY, "company_id", "partner_code"]
    match_keys = [f"md5('tax ' || {trim('tax')}) AS a", "md5('name ' || name) AS b"]
    df = materialize(_with_name_key(partners).selectExpr(*id_columns, *match_keys))
    component_lookup = Lookup(connected_components(df.select("a", "b")), "node")
    df = df.selectExpr(
        *id_columns, "coalesce(a, b, concat(batch_id, '/', row_no)) AS node"
    )
    df = component_lookup.attach(df, "node", _ROW_KEY, component="component")
    df = df.selectExpr(*id_columns, "coalesce(component, node) AS firm")
    aggs = aliased_columns(
        first="min(struct(batch_id, row_no))",
        size="count(*)",
        companies="count(DISTINCT company_id)",
    )
    group_lookup = Lookup(materialize(df.groupBy("firm").agg(*aggs)), "firm")
    group_columns = {
        "group_batch_id": "first.batch_id",
        "group_row_no": "first.row_no",
        "group_size": "size",
        "company_count": "companies",
    }
    return group_lookup.attach(df, "firm", _ROW_KEY, **group_columns).drop("firm")


def similar_partner_names(
    spark: SparkSession, source_dir: str, **settings
) -> DataFrame:
    """Return pairs of partner names that are likely spelling variants, with their trigram similarity."""
    partners = Workspace(spark, source_dir, **settings).star().table("dim_partner")
    raw_names = (
        partners.select("partner_name").filter("partner_name IS NOT NULL").distinct()
    )
    return find_similar_pairs(_with_name_key(raw_names).select("name").distinct())
