"""Determine which rows remain after batches overwrite one another, without applying the batches sequentially.

A batch overwrites (claims) periods for its company and feed: the range from its first to its last date, its day, its
month, or the whole table. Applying batches in load order leaves each period with the rows of the latest batch that
claimed it. This reduces to a ``max`` per period, so it needs no loop, and the result does not depend on the order
in which batches arrive or how they are split across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from finsheet.functions.sql import aliased_columns
from finsheet.session import union_all

OWNER_KEY = ["company_id", "feed"]
WHOLE_TABLE_PERIOD = "DATE'1970-01-01'"


def period_expr(load_mode: str, date_column: str | None) -> str:
    """Return a SQL expression for a row's period as a date. Rows with a null period are never overwritten."""
    exprs_by_mode = {
        "replace": WHOLE_TABLE_PERIOD,
        "range": f"date(`{date_column}`)",
        "day": f"date(`{date_column}`)",
        "month": f"trunc(`{date_column}`, 'MM')",
        "condition": f"date(`{date_column}`)" if date_column else "date(NULL)",
    }
    return exprs_by_mode.get(load_mode, "date(NULL)")


def resolve_period_owners(
    loads: DataFrame, by_range: bool, occupied_years: DataFrame | None = None
) -> DataFrame:
    """Return the latest batch to claim each period, as company_id, feed, period, batch_id and is_new.

    ``loads`` has one row per batch: company_id, feed, batch_id, created_at, is_new, its distinct ``periods``
    and ``undated_rows``. A batch claims those periods or, if ``by_range`` is set, every day from the first to the last.
    Undated rows belong to a null period claimed only by their own batch. ``occupied_years`` (company_id, feed, year)
    lists the years with existing rows from batches outside ``loads``.
    """
    loads = loads.selectExpr(
        *OWNER_KEY,
        "periods",
        "undated_rows",
        "struct(created_at, batch_id, is_new) AS claim",
    )
    if by_range:
        claims = _expand_ranges_to_days(loads, occupied_years)
    else:
        claims = _explode_claims(loads, "periods", "period").drop("periods")
    latest_claims = claims.groupBy(
        *[name for name in claims.columns if name != "claim"]
    ).agg(*aliased_columns(claim="max(claim)"))
    return latest_claims.select(*OWNER_KEY, "period", "claim.batch_id", "claim.is_new")


def collect_retained_periods(owners: DataFrame) -> DataFrame:
    """Return the company and retained periods (``kept``) of each batch that retains any rows."""
    return owners.groupBy("batch_id").agg(
        *aliased_columns(company_id="min(company_id)", kept="collect_list(period)")
    )


def is_period_retained(period: str, retained_periods: str = "kept") -> str:
    return f"({period} IS NULL OR array_contains({retained_periods}, {period}))"


def clip_range_to_year(first_day: str, last_day: str) -> tuple[str, str]:
    """Return SQL expressions for the start and end of a date range clipped to ``year``."""
    return (
        f"greatest({first_day}, make_date(year, 1, 1))",
        f"least({last_day}, make_date(year, 12, 31))",
    )


def _explode_claims(loads: DataFrame, array_expr: str, alias: str) -> DataFrame:
    exploded = loads.selectExpr(
        "*",
        f"explode(if(undated_rows > 0, array_append({array_expr}, NULL), {array_expr})) AS {alias}",
    )
    return exploded.selectExpr(
        *OWNER_KEY,
        "periods",
        "claim",
        alias,
        f"if({alias} IS NULL, claim.batch_id, NULL) AS only_for",
    )


def _expand_ranges_to_days(
    loads: DataFrame, occupied_years: DataFrame | None
) -> DataFrame:
    """Ranges as days. One mistyped year makes a range span centuries, so only years with rows are spelled out.

    Equal ranges are merged first, which leaves a company at most 366 * 367 / 2 ranges per year.
    """
    first_day, last_day = clip_range_to_year("array_min(periods)", "array_max(periods)")
    ranges = _explode_claims(
        loads, "sequence(year(array_min(periods)), year(array_max(periods)))", "year"
    ).selectExpr(
        *OWNER_KEY,
        "year",
        "only_for",
        "claim",
        f"if(year IS NULL, NULL, {first_day}) AS first_day",
        f"if(year IS NULL, NULL, {last_day}) AS last_day",
        "year IS NULL OR exists(periods, day -> year(day) = year) AS has_rows",
    )
    if occupied_years is not None:
        ranges = union_all(
            [ranges, occupied_years.selectExpr(*OWNER_KEY, "year", "true AS has_rows")]
        )
    year_key = [*OWNER_KEY, "year", "only_for"]
    return (
        ranges.groupBy(*year_key, "first_day", "last_day")
        .agg(*aliased_columns(claim="max(claim)", has_rows="max(has_rows)"))
        .selectExpr(
            "*",
            f"max(has_rows) OVER (PARTITION BY {', '.join(year_key)}) AS is_occupied",
        )
        .filter("is_occupied AND claim IS NOT NULL")
        .selectExpr(
            *year_key,
            "claim",
            "explode_outer(sequence(unix_date(first_day), unix_date(last_day))) AS day_no",
        )
        .selectExpr(*year_key, "claim", "date_from_unix_date(day_no) AS period")
    )
