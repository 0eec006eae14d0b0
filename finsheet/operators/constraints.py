"""Row constraints, validated before a load deletes any data, and upsert merge logic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from finsheet.config import Feed
from finsheet.functions.sql import any_of, literal, aliased_columns

VIOLATIONS = "_broken"
MISSING_KEY = "_keyless"


def violation_conditions(feed: Feed) -> dict[str, str]:
    """Map the description of each feed constraint to a SQL predicate that matches rows violating it."""
    conditions = {}
    for field in feed.fields:
        column = field.target_column
        if not field.nullable:
            conditions[f"{column} is null"] = f"`{column}` IS NULL"
        if feed.check_lengths and field.max_length is not None:
            conditions[f"{column} is longer than {field.max_length}"] = (
                f"length(`{column}`) > {field.max_length}"
            )
    if feed.upsert_key:
        key = ", ".join(feed.upsert_key)
        conditions[f"{key} is repeated"] = (
            f"NOT {_missing_key_condition(feed)} AND count(*) OVER (PARTITION BY batch_id, {key}) > 1"
        )
    return conditions


def constraint_checks(feed: Feed) -> dict[str, str]:
    """Return SQL expressions for the validation columns.

    ``VIOLATIONS`` lists a row's constraint violations, which fail its batch. ``MISSING_KEY`` excludes only that row.
    """
    checks = [
        f"if({condition}, {literal(message)}, NULL)"
        for message, condition in violation_conditions(feed).items()
    ]
    violations_expr = (
        f"nullif(concat_ws('; ', {', '.join(checks)}), '')"
        if checks
        else "string(NULL)"
    )
    return {VIOLATIONS: violations_expr, MISSING_KEY: _missing_key_condition(feed)}


def last_write_per_key(writes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Merge writes into one row per key, keeping the latest values and the first surrogate key.

    The output has the same columns as the input, so existing rows can be merged with new writes.
    """
    metadata_columns = ["row_key", "first_written_at", "first_batch_id", "write_count"]
    value_columns = ", ".join(
        f"`{name}`"
        for name in writes.columns
        if name not in [*key_columns, *metadata_columns]
    )
    merged = writes.groupBy(*key_columns).agg(
        *aliased_columns(
            _last=f"max_by(struct({value_columns}), struct(written_at, batch_id))",
            _first="min(struct(first_written_at, first_batch_id))",
            row_key="min(row_key)",
            write_count="sum(write_count)",
        )
    )
    return merged.select("*", "_last.*", "_first.*").select(*writes.columns)


def _missing_key_condition(feed: Feed) -> str:
    return any_of(f"`{name}` IS NULL" for name in feed.upsert_key)
