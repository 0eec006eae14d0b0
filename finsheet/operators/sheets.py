"""Convert raw sheet rows into named, typed records for any number of workbooks at once.

Every sheet has its own column order. Rows are shuffled once, by sheet; a window then propagates the column
positions from the header row to the rows below it, and the transforms' windows reuse that partitioning.
The file format limits a sheet to 1,048,576 rows, which bounds the size of each window partition regardless
of how much data a company has.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from finsheet.config import Feed, Field, Sheet
from finsheet.functions.cells import (
    cell,
    read_as,
    parse_trimmed,
    trim_cells,
    null_if_blank,
)
from finsheet.functions.headers import flatten_two_row_header
from finsheet.functions.sql import (
    any_of,
    case_when,
    is_in,
    let,
    literal,
    literal_array,
    literal_map,
    with_sql_columns,
)
from finsheet.functions.text import trim

ORIGIN_COLUMNS = ["company_id", "feed", "batch_id", "sheet_idx", "sheet_name", "row_no"]

_SHEET_WINDOW_SPEC = "PARTITION BY batch_id, sheet_idx ORDER BY row_no"
RUNNING_WINDOW = (
    f"OVER ({_SHEET_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
PRECEDING_ROWS_WINDOW = (
    f"OVER ({_SHEET_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
WHOLE_SHEET_WINDOW = f"OVER ({_SHEET_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


def fill_down(expr: str) -> str:
    """Return SQL that forward-fills ``expr`` with the last non-null value within each sheet."""
    return f"last({expr}, true) {RUNNING_WINDOW}"


def is_at_or_after(condition: str) -> str:
    """Return a predicate that is true if ``condition`` holds for this row or an earlier row in its sheet."""
    return f"max(coalesce({condition}, false)) {RUNNING_WINDOW}"


def case_by_feed(feeds: Sequence[Feed], get_expr: Callable[[Feed], str]) -> str:
    """Return SQL that selects an expression by the row's ``feed``. Valid only for rows of the given feeds."""
    return _simplified_case(
        [(f"feed = {literal(feed.name)}", get_expr(feed)) for feed in feeds]
    )


def feed_setting(feeds: Sequence[Feed], get_constant: Callable[[Feed], str]) -> str:
    """Like ``case_by_feed``, but for constants. A single map lookup keeps the generated code short for many feeds."""
    constants = {feed.name: get_constant(feed) for feed in feeds}
    if len(set(constants.values())) == 1:
        return constants[feeds[0].name]
    entries = ", ".join(
        f"{literal(name)}, {value}"
        for name, value in constants.items()
        if value != "NULL"
    )
    return f"map({entries})[feed]"


def with_sheet_settings(sheet_rows: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add ``sheet_label`` (null unless the feed lists the sheet), ``is_read``, ``header_row`` and ``header_depth``."""

    def sheet_setting(i: int, get_value: Callable[[Sheet], str | int | None]) -> str:
        return feed_setting(
            feeds,
            lambda feed: literal(
                get_value(feed.sheets[i]) if i < len(feed.sheets) else None
            ),
        )

    def matches_sheet(i: int) -> str:
        index = sheet_setting(i, lambda sheet: sheet.index)
        name = sheet_setting(
            i, lambda sheet: sheet.label if sheet.index is None else None
        )
        return f"(sheet_idx = {index} OR sheet_name = {name})"

    indices = range(max(len(feed.sheets) for feed in feeds))
    label = case_when(
        (matches_sheet(i), sheet_setting(i, lambda sheet: sheet.label)) for i in indices
    )
    default_branch, *branches = [
        (matches_sheet(i), sheet_setting(i, lambda sheet: sheet.header_row))
        for i in indices
    ]
    return sheet_rows.filter(is_in("feed", [feed.name for feed in feeds])).selectExpr(
        "*",
        f"{label} AS sheet_label",
        f"{any_of([*map(matches_sheet, indices), feed_setting(feeds, lambda feed: literal(feed.all_sheets))])} AS is_read",
        f"{case_when(branches, default_branch[1])} AS header_row",
        f"{feed_setting(feeds, lambda feed: literal(feed.header_depth))} AS header_depth",
    )


def filter_header_rows(sheet_rows: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return only the header rows of the sheets that the feeds read."""
    is_header = (
        "is_read AND row_no >= header_row AND row_no < header_row + header_depth"
    )
    max_header_row = max(
        sheet.header_row + feed.header_depth - 1
        for feed in feeds
        for sheet in feed.sheets
    )
    rows = with_sheet_settings(sheet_rows.filter(f"row_no <= {max_header_row}"), feeds)
    return rows.filter(is_header).select(*sheet_rows.columns)


def header_names(feeds: Sequence[Feed], upper_cells: str, lower_cells: str) -> str:
    """Return SQL for a sheet's column headers, built from the cells of the header row and the row below it.

    A field's header aliases resolve to its source header, unless the sheet also contains that header.
    """

    def alias_map(feed: Feed) -> str:
        return literal_map(
            {
                alias: field.source_header
                for field in feed.fields
                for alias in field.other_headers
            }
        )

    depths = sorted({feed.header_depth for feed in feeds})
    names_by_depth = {
        1: trim_cells(upper_cells),
        2: flatten_two_row_header(upper_cells, lower_cells),
    }
    names = _simplified_case(
        [(f"header_depth = {depth}", names_by_depth[depth]) for depth in depths]
    )
    if not any(field.other_headers for feed in feeds for field in feed.fields):
        return names
    resolved_name = (
        "if(_meant IS NULL OR array_contains(_names, _meant), _name, _meant)"
    )
    resolved_name = let(
        "_meant", f"{feed_setting(feeds, alias_map)}[_name]", resolved_name
    )
    return let("_names", names, f"transform(_names, _name -> {resolved_name})")


def required_headers(feeds: Sequence[Feed]) -> str:
    return feed_setting(
        feeds,
        lambda feed: literal_array(
            field.source_header for field in feed.required_fields
        ),
    )


def reads_one_sheet(feeds: Sequence[Feed]) -> bool:
    """Return whether every feed reads a single sheet, so ``extract_body_rows`` partitions by batch alone."""
    return not any(feed.all_sheets or len(feed.sheets) > 1 for feed in feeds)


def extract_body_rows(
    sheet_rows: DataFrame, feeds: Sequence[Feed], facts: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the rows below the header of each sheet that has the required headers, with the field ``positions``.

    ``facts`` are expressions over ``row_no``, ``cells`` and ``header`` (null except on the header row). Each
    becomes a column that holds, for all rows of a sheet, its first non-null value in that sheet.
    """
    rows = with_sheet_settings(sheet_rows, feeds).filter("is_read")
    # With one sheet per batch, partitioning by batch alone lets downstream joins on batch_id reuse the shuffle.
    if reads_one_sheet(feeds):
        rows = rows.repartition("batch_id")
    if any(feed.header_depth == 2 for feed in feeds):
        rows = rows.selectExpr(
            "*",
            f"lead(if(row_no = header_row + 1, cells, NULL)) OVER ({_SHEET_WINDOW_SPEC}) AS below",
        )
    rows = rows.selectExpr(
        "*",
        f"if(row_no = header_row, {header_names(feeds, 'cells', 'below')}, NULL) AS header",
    )

    source_headers = feed_setting(
        feeds, lambda feed: literal_array(field.source_header for field in feed.fields)
    )
    has_required_headers = f"size(array_except({required_headers(feeds)}, header)) = 0"
    positions = (
        f"transform({source_headers}, name -> int(array_position(header, name)) - 1)"
    )
    facts = {
        "positions": f"if(header IS NOT NULL AND {has_required_headers}, {positions}, NULL)",
        **(facts or {}),
    }
    fact_columns = [
        f"first({expr}, true) {WHOLE_SHEET_WINDOW} AS {name}"
        for name, expr in facts.items()
    ]
    is_header_optional = is_in(
        "feed", [feed.name for feed in feeds if not feed.required_fields]
    )
    return (
        rows.selectExpr(
            *ORIGIN_COLUMNS,
            "cells",
            "row_no >= header_row + header_depth AS in_body",
            *fact_columns,
        )
        .filter(f"in_body AND (positions IS NOT NULL OR {is_header_optional})")
        .drop("in_body")
    )


def with_fields(
    body_rows: DataFrame, feed: Feed, blank_tokens: Sequence[str]
) -> DataFrame:
    """Add one string column per field of the feed, null where the cell is blank."""
    field_exprs = {
        field.target_column: cell(f"positions[{i}]", blank_tokens)
        for i, field in enumerate(feed.fields)
    }
    return with_sql_columns(body_rows, **field_exprs)


def is_record(feeds: Sequence[Feed], blank_tokens: Sequence[str]) -> str:
    """Return a predicate for body rows with a non-blank required field, or any non-blank field if all are optional."""

    def field_indices(feed: Feed) -> str:
        return literal_array(
            map(feed.fields.index, feed.required_fields or feed.fields), "int"
        )

    return f"exists({feed_setting(feeds, field_indices)}, nth -> {cell('positions[nth]', blank_tokens)} IS NOT NULL)"


def field_text(
    feeds: Sequence[Feed], target_column: str, blank_tokens: Sequence[str]
) -> str:
    """Return SQL for one field's text in the body rows of several feeds; null for feeds without that field."""

    def position_expr(feed: Feed) -> str:
        columns = [field.target_column for field in feed.fields]
        return (
            f"positions[{columns.index(target_column)}]"
            if target_column in columns
            else "-1"
        )

    return cell(case_by_feed(feeds, position_expr), blank_tokens)


def unpivot_records(
    body_rows: DataFrame, feeds: Sequence[Feed], blank_tokens: Sequence[str]
) -> DataFrame:
    """Unpivot the body rows of several feeds into one row per record and field, with ``text`` null if blank.

    ``field_no`` is the field's index across the fields of all the given feeds.
    """
    offset = feed_setting(
        feeds,
        lambda feed: str(
            sum(len(prior.fields) for prior in feeds[: feeds.index(feed)])
        ),
    )
    return (
        body_rows.filter(is_record(feeds, blank_tokens))
        .selectExpr(
            *ORIGIN_COLUMNS,
            f"{offset} AS first_field",
            "transform(positions, place -> get(cells, place)) AS texts",
        )
        .selectExpr(*ORIGIN_COLUMNS, "first_field", "posexplode(texts) AS (nth, text)")
        .selectExpr(
            *ORIGIN_COLUMNS,
            "first_field + nth AS field_no",
            f"{null_if_blank('text', blank_tokens)} AS text",
        )
    )


def cast_fields(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast the fields that are still strings to their configured types."""
    string_columns = {name for name, dtype in records.dtypes if dtype == "string"}
    target_types = {
        field.target_column: field.column_type
        for field in fields
        if field.target_column in string_columns
    }
    boolean_exprs = {
        name: read_as(f"`{name}`", dtype)
        for name, dtype in target_types.items()
        if dtype == "boolean"
    }
    to_parse = {
        name: dtype
        for name, dtype in target_types.items()
        if dtype not in ("string", "boolean")
    }
    if boolean_exprs or to_parse:
        records = with_sql_columns(
            records, **boolean_exprs, **{name: trim(f"`{name}`") for name in to_parse}
        )
        records = with_sql_columns(
            records,
            **{
                name: parse_trimmed(f"`{name}`", dtype)
                for name, dtype in to_parse.items()
            },
        )
    return records


def _simplified_case(branches: list[tuple[str, str]]) -> str:
    values = {value for _, value in branches}
    return values.pop() if len(values) == 1 else case_when(branches)
