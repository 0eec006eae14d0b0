"""Registry of transforms (map a batch's records to table rows) and links (post-load steps that need full tables)."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from finsheet.config import Config, ConfigError, Feed

TableLookup = Callable[[str], DataFrame]

WARNING = "_warning"
"""Optional string column added by a transform or link. Its values are reported with the load but not persisted."""


@dataclass(frozen=True)
class Context:
    """Additional inputs available to a transform. ``lookup`` returns a loaded table covering all companies."""

    feed: Feed
    config: Config
    batches: DataFrame
    sheet_rows: DataFrame
    lookup: TableLookup


@dataclass(frozen=True)
class Transform:
    """Converts the records from all batches of a feed into table rows in a single DataFrame plan.

    ``apply`` receives the origin columns (company_id, feed, batch_id, sheet_idx, sheet_name, row_no), the raw
    ``cells`` and the mapped fields as strings. It must preserve the origin columns; fields are cast afterwards.

    - ``adds``: derived columns and their Spark types.
    - ``looks_up``: tables read through ``Context.lookup``; these dependencies are loaded first.
    - ``facts``: returns per-sheet metadata to add as columns, see ``operators.sheets.extract_body_rows``.
    - ``all_rows``: whether to include rows whose mapped fields are all blank.
    - ``side_sheets``: additional sheets read from ``Context.sheet_rows``; a missing sheet produces a warning.
    - ``row_order``: sort columns for the output rows of each sheet.
    - ``numbered``: name of a column to populate with 1-based row numbers within each sheet.
    - ``zero_if_missing``: amount columns that default to 0 when the cell is blank or cannot be parsed.
    """

    apply: Callable[[DataFrame, Context], DataFrame]
    adds: Mapping[str, str] = field(default_factory=dict)
    looks_up: tuple[str, ...] = ()
    facts: Callable[[Config], Mapping[str, str]] | None = None
    all_rows: bool = False
    side_sheets: tuple[str, ...] = ()
    row_order: tuple[str, ...] = ("row_no",)
    numbered: str | None = None
    zero_if_missing: tuple[str, ...] = ()

    @property
    def derived_columns(self) -> dict[str, str]:
        return {**({self.numbered: "int"} if self.numbered else {}), **self.adds}


@dataclass(frozen=True)
class Link:
    """Post-processes a loaded table using other tables of the same company, regardless of arrival order.

    ``key_order`` lists SQL expressions that sort a company's output rows when the surrogate key sequence restarts.
    """

    apply: Callable[[DataFrame, TableLookup, Config], DataFrame]
    adds: Mapping[str, str] = field(default_factory=dict)
    looks_up: tuple[str, ...] = ()
    key_order: tuple[str, ...] = ()


_TRANSFORMS: dict[str, Transform] = {
    "none": Transform(lambda records, context: records)
}
_LINKS: dict[str, Link] = {}


def transform(*names: str, **options):
    """Decorator that registers a function as a transform under the given names; see ``Transform`` for options."""

    def register(func):
        _TRANSFORMS.update(dict.fromkeys(names, Transform(func, **options)))
        return func

    return register


def link(table: str, **options):
    """Decorator that registers a function as the link step for a table; see ``Link`` for options."""

    def register(func):
        _LINKS[table] = Link(func, **options)
        return func

    return register


def transform_of(feed: Feed) -> Transform:
    name = feed.transform or (feed.name if feed.name in _TRANSFORMS else "none")
    if name not in _TRANSFORMS:
        raise ConfigError(
            f"{feed.name}: unknown transform {name!r}, registered are {sorted(_TRANSFORMS)}"
        )
    return _TRANSFORMS[name]


def link_of(table: str) -> Link | None:
    return _LINKS.get(table)
