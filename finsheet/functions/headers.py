"""Flatten sheet headers and look up columns by header text."""

from __future__ import annotations

from collections.abc import Callable

from finsheet.functions.cells import trim_cells
from finsheet.functions.sql import literal


def flatten_two_row_header(upper: str, lower: str) -> str:
    """Flatten two header rows into one ``upper_lower`` name per column, or null for unnamed columns.

    A merged upper cell stores its text only in its leftmost column, so blanks are forward-filled from the left.
    """
    lower = f"coalesce({lower}, array())"
    pairs = f"zip_with({trim_cells(upper)}, {trim_cells(lower)}, (a, b) -> named_struct('top', a, 'low', b))"
    initial_state = (
        "named_struct('top', string(NULL), 'names', CAST(array() AS array<string>))"
    )
    filled_upper = "coalesce(pair.top, seen.top)"
    name = f"concat({filled_upper}, coalesce(concat('_', pair.low), ''))"
    next_state = f"named_struct('top', {filled_upper}, 'names', concat(seen.names, array({name})))"
    return f"aggregate({pairs}, {initial_state}, (seen, pair) -> {next_state}, seen -> seen.names)"


def find_first_column(predicate: Callable[[str], str]) -> str:
    """Return the index of the first name in ``header`` that matches ``predicate``, or null."""
    return f"array_min({_matching_column_indices(predicate)})"


def find_last_column(predicate: Callable[[str], str]) -> str:
    """Return the index of the last name in ``header`` that matches ``predicate``, or null."""
    return f"array_max({_matching_column_indices(predicate)})"


def find_column_by_name(name: str) -> str:
    return find_first_column(lambda header: f"{header} = {literal(name)}")


def _matching_column_indices(predicate: Callable[[str], str]) -> str:
    return f"transform(header, (title, place) -> if({predicate('title')}, place, NULL))"
