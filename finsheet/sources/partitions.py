"""SQL expressions for the partition labels of warehouse tables. Every scheme has bounded cardinality."""

from __future__ import annotations

from datetime import date

from finsheet.sources.warehouse import Snapshot

COMPANY_GROUPS_SETTING = "spark.finsheet.companyGroups"
DEFAULT_COMPANY_GROUPS = 4
BATCHES_PER_GROUP = 1_000_000
BATCH_GROUPS = 1024
# Out-of-range dates, such as mistyped years, are clamped to the first or last month of the century.
FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2099, 12, 31)

BATCH_GROUP = f"concat('b', pmod(batch_id div {BATCHES_PER_GROUP}, {BATCH_GROUPS}))"


def company_group(snapshot: Snapshot) -> str:
    """Build a SQL expression that hashes companies into buckets. A warehouse's bucket count is fixed on first use."""
    if "company_groups" not in snapshot.marks:
        if "load_results" in snapshot:
            raise RuntimeError(
                "this warehouse has the layout of version 0.1; rebuild it into a new folder"
            )
        snapshot.marks["company_groups"] = int(
            snapshot.spark.conf.get(COMPANY_GROUPS_SETTING, str(DEFAULT_COMPANY_GROUPS))
        )
    return f"concat('g', pmod(xxhash64(bigint(company_id)), {snapshot.marks['company_groups']}))"


def month_label(date_expr: str) -> str:
    """Build a SQL expression that formats the clamped date as ``yyyy-MM``, or ``undated`` if it is null."""
    clamped = f"least(greatest({date_expr}, DATE'{FIRST_DAY}'), DATE'{LAST_DAY}')"
    return f"if({date_expr} IS NULL, 'undated', left(string({clamped}), 7))"


def month_of(day: date) -> str:
    """Return the ``month_label`` value for a Python date."""
    return f"{min(max(day, FIRST_DAY), LAST_DAY):%Y-%m}"


def company_group_and_month(snapshot: Snapshot, date_expr: str) -> str:
    return f"concat({company_group(snapshot)}, '-', {month_label(date_expr)})"


FEED_AND_UPLOAD_MONTH = f"concat(feed, '-', {month_label('date(created_at)')})"
MODIFIED_MONTH = month_label("date(modified_at)")
