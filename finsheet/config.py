"""Feed configuration: how files, sheets and columns map to target tables, and how those tables are loaded."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from finsheet.functions.cells import BLANK_TOKENS

PERIOD_MODES = ("range", "day", "month")
LOAD_MODES = ("replace", *PERIOD_MODES, "condition", "append", "upsert")
SURROGATE_KEY_MODES = ("continue", "restart", "shared")

# Placeholders for the batch's min and max dates in a delete condition, with or without quotes.
BATCH_DATE_PLACEHOLDER_PATTERN = re.compile(r"'?\{(min_date|max_date)\}'?")

# Maps unparameterized config type names to Spark types.
SPARK_TYPE_MAP = {
    "text": "string",
    "varchar": "string",
    "integer": "int",
    "int": "int",
    "int4": "int",
    "bigint": "bigint",
    "int8": "bigint",
    "numeric": "decimal(38,18)",
    "float": "double",
    "double precision": "double",
    "real": "float",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "boolean": "boolean",
}

_VARCHAR_TYPE_PATTERN = re.compile(r"(?:var)?char\s*\(\s*(\d+)\s*\)", re.IGNORECASE)
_NUMERIC_TYPE_PATTERN = re.compile(
    r"numeric\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)", re.IGNORECASE
)
_SHEET_INDEX_PATTERN = re.compile(r"index_(\d+)")
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


class ConfigError(ValueError):
    """Raised when the configuration is invalid."""


def _check_identifier(name: str) -> None:
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ConfigError(
            f"{name!r} must be a letter followed by letters, digits or underscores"
        )


def _check_distinct(names: list[str], label: str) -> None:
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ConfigError(f"{label} must be distinct: {duplicates}")


def to_spark_type(dtype: str) -> str:
    """Convert a config type name to its Spark type."""
    dtype = dtype.strip().lower()
    if dtype in SPARK_TYPE_MAP:
        return SPARK_TYPE_MAP[dtype]
    if _VARCHAR_TYPE_PATTERN.fullmatch(dtype):
        return "string"
    if match := _NUMERIC_TYPE_PATTERN.fullmatch(dtype):
        precision = int(match[1])
        scale = int(match[2] or 0)
        if max(scale, 1) <= precision <= 38:
            return f"decimal({precision},{scale})"
    raise ConfigError(f"unknown dtype {dtype!r}")


@dataclass(frozen=True)
class Field:
    """Mapping from a source sheet column to a target table column.

    An ``optional`` field may be missing from the sheet and is ignored when deciding whether a row is a record.
    A null in a field that isn't ``nullable`` fails the whole batch. ``other_headers`` lists fallback headers to use
    when ``source_header`` is missing.
    """

    source_header: str
    target_column: str
    dtype: str
    optional: bool = False
    nullable: bool = True
    other_headers: Sequence[str] = ()

    def __post_init__(self):
        _check_identifier(self.target_column)
        to_spark_type(self.dtype)

    @property
    def column_type(self) -> str:
        return to_spark_type(self.dtype)

    @property
    def max_length(self) -> int | None:
        match = _VARCHAR_TYPE_PATTERN.fullmatch(self.dtype.strip())
        return int(match[1]) if match else None


@dataclass(frozen=True)
class Sheet:
    """A required sheet, identified by exact name or as ``index_N``, and its 1-based header row."""

    label: str
    header_row: int

    @property
    def index(self) -> int | None:
        match = _SHEET_INDEX_PATTERN.fullmatch(self.label)
        return int(match[1]) if match else None


@dataclass(frozen=True)
class Feed:
    """Configuration for loading one type of workbook into a target table.

    ``load_mode`` determines which existing rows of the same company and feed a batch deletes: all rows (``replace``),
    rows between its min and max dates (``range``), rows in its ``day`` or ``month``, rows matching the SQL
    ``delete_condition`` (``condition``; it may reference the batch's ``{min_date}`` and ``{max_date}``), rows
    with the same ``upsert_key`` (``upsert``) or none (``append``). ``transform`` names a registered transform and
    defaults to the one with the feed's name, if any. With ``check_lengths``, text exceeding its ``varchar(n)``
    limit fails the whole batch.

    ``surrogate_key`` controls ``row_key`` generation: ``continue`` uses a per-company sequence that starts at 1 and
    never reuses keys, ``restart`` resets it to 1 whenever the company's rows are replaced, and ``shared`` uses one
    sequence for all companies.
    """

    name: str
    file_pattern: str
    target_table: str
    sheets: tuple[Sheet, ...]
    fields: tuple[Field, ...] = ()
    load_mode: str = "replace"
    report_group: str | None = None
    all_sheets: bool = False
    header_depth: int = 1
    transform: str | None = None
    date_column: str | None = None
    upsert_key: tuple[str, ...] = ()
    check_lengths: bool = False
    delete_condition: str | None = None
    surrogate_key: str = "continue"

    def __post_init__(self):
        _check_identifier(self.name)
        _check_identifier(self.target_table)
        _check_distinct([sheet.label for sheet in self.sheets], f"{self.name}: sheets")
        _check_distinct(
            [feed_field.target_column.lower() for feed_field in self.fields],
            f"{self.name}: columns",
        )
        if not self.sheets:
            raise ConfigError(f"{self.name}: needs at least one sheet")
        if self.load_mode not in LOAD_MODES:
            raise ConfigError(
                f"{self.name}: unknown load mode {self.load_mode!r}, expected one of {LOAD_MODES}"
            )
        if self.header_depth not in (1, 2):
            raise ConfigError(f"{self.name}: header_depth must be 1 or 2")
        if (self.load_mode == "upsert") != bool(self.upsert_key):
            raise ConfigError(
                f"{self.name}: load mode 'upsert' and upsert_key go together"
            )
        if (self.load_mode == "condition") != bool(self.delete_condition):
            raise ConfigError(
                f"{self.name}: load mode 'condition' and delete_condition go together"
            )
        if self.surrogate_key not in SURROGATE_KEY_MODES:
            raise ConfigError(
                f"{self.name}: surrogate_key must be one of {SURROGATE_KEY_MODES}"
            )
        if self.surrogate_key == "restart" and self.load_mode != "replace":
            raise ConfigError(
                f"{self.name}: only load mode 'replace' can restart the surrogate key"
            )

    @property
    def needs_dates(self) -> bool:
        """Whether a batch needs at least one dated row to determine which rows it replaces."""
        return self.load_mode in PERIOD_MODES or bool(
            BATCH_DATE_PLACEHOLDER_PATTERN.search(self.delete_condition or "")
        )

    @property
    def required_fields(self) -> tuple[Field, ...]:
        return tuple(
            feed_field for feed_field in self.fields if not feed_field.optional
        )


@dataclass(frozen=True)
class Config:
    """The feeds in load order, and the word lists (ordered term-to-value mappings) used by transforms.

    A field is read as null if its trimmed cell value is in ``blank_tokens``.
    """

    feeds: tuple[Feed, ...]
    terms: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    plan_year: int = 2026
    blank_tokens: Sequence[str] = BLANK_TOKENS

    def __post_init__(self):
        _check_distinct([feed.name for feed in self.feeds], "feed names")

    def feed(self, name: str) -> Feed:
        for feed in self.feeds:
            if feed.name == name:
                return feed
        raise ConfigError(f"unknown feed {name!r}")

    def choose(self, names: Iterable[str] | None = None) -> list[Feed]:
        """Select feeds by feed name or report group, or return all feeds if no names are given."""
        names = set(names or ())
        unknown = names - {
            name for feed in self.feeds for name in (feed.name, feed.report_group)
        }
        if unknown:
            raise ConfigError(f"unknown feeds or report groups: {sorted(unknown)}")
        return [
            feed
            for feed in self.feeds
            if not names or names & {feed.name, feed.report_group}
        ]

    def word_list(self, name: str) -> Mapping[str, str]:
        return self.terms.get(name, {})

    def with_feed(self, feed: Feed) -> Config:
        """Return a copy with ``feed`` added, replacing any existing feed with the same name."""
        feeds = {existing.name: existing for existing in self.feeds} | {feed.name: feed}
        return replace(self, feeds=tuple(feeds.values()))

    def with_table(self, table: str, **settings) -> Config:
        """Return a copy with ``settings`` applied to every feed that targets ``table``."""
        feeds = tuple(
            replace(feed, **settings) if feed.target_table == table else feed
            for feed in self.feeds
        )
        return replace(self, feeds=feeds)

    def accepting_suffix(self, suffix: str) -> Config:
        """Return a copy in which every field also accepts its source header with ``suffix`` appended."""

        def add_header_alias(feed_field: Field) -> Field:
            return replace(
                feed_field,
                other_headers=(
                    *feed_field.other_headers,
                    feed_field.source_header + suffix,
                ),
            )

        feeds = tuple(
            replace(feed, fields=tuple(map(add_header_alias, feed.fields)))
            for feed in self.feeds
        )
        return replace(self, feeds=feeds)

    def sending_all_files_to(self, name: str) -> Config:
        """Return a copy that routes all files exclusively to the named feed."""
        target_feed = self.feed(name)
        feeds = tuple(
            replace(feed, file_pattern="*" if feed is target_feed else "")
            for feed in self.feeds
        )
        return replace(self, feeds=feeds)

    @classmethod
    def from_dict(cls, document: Mapping) -> Config:
        """Build a configuration from parsed YAML or JSON whose keys match the dataclass field names."""
        try:
            feeds = tuple(_feed_from_dict(entry) for entry in document["feeds"])
            terms = {
                name: (
                    dict(words)
                    if isinstance(words, Mapping)
                    else dict.fromkeys(words, "")
                )
                for name, words in document.get("terms", {}).items()
            }
            return cls(**{**document, "feeds": feeds, "terms": terms})
        except (KeyError, TypeError) as error:
            raise ConfigError(f"malformed configuration: {error}") from error


def _feed_from_dict(entry: Mapping) -> Feed:
    nested = {
        "sheets": tuple(Sheet(**sheet) for sheet in entry["sheets"]),
        "fields": tuple(Field(**feed_field) for feed_field in entry.get("fields", ())),
        "upsert_key": tuple(entry.get("upsert_key", ())),
    }
    return Feed(**{**entry, **nested})
