"""Helpers for building SQL expressions from configuration values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def literal(value: str | int | bool | date | datetime | None) -> str:
    """Render a Python value as a SQL literal. ``$`` is escaped because Spark substitutes ``${name}`` in SQL text."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return str(value)


def literal_array(values: Iterable, element_type: str = "string") -> str:
    return f"CAST(array({', '.join(map(literal, values))}) AS array<{element_type}>)"


def literal_map(mapping: Mapping[str, str]) -> str:
    return (
        f"map_from_arrays({literal_array(mapping)}, {literal_array(mapping.values())})"
    )


def is_in(value: str, choices: Iterable) -> str:
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def any_of(conditions: Iterable[str]) -> str:
    return "(" + (" OR ".join(conditions) or "false") + ")"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, value) pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``. Spark interprets the body without codegen."""
    return f"transform(array({value}), {name} -> {body})[0]"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` or ``agg`` from ``name="SQL expression"`` pairs."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_sql_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Replace or append columns from ``name="SQL expression"`` pairs, like ``withColumns``."""
    projection = {name: f"`{name}`" for name in rows.columns}
    projection.update(
        {name: f"{expression} AS `{name}`" for name, expression in expressions.items()}
    )
    return rows.selectExpr(*projection.values())
