"""Parse cell text into nulls, numbers, dates and booleans.

Cells that cannot be parsed as the target type become null. These expressions never raise, regardless of ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from finsheet.functions.sql import case_when, is_in, let, literal_array
from finsheet.functions.text import trim

# Tokens treated as null, and the exact spellings accepted for true and false.
BLANK_TOKENS = ("", "N/A", "NULL", "null", "None", "nan", "-")
TRUE_TOKENS = ("true", "True", "1")
FALSE_TOKENS = ("false", "False", "0")

# Spark's casts are too permissive (they accept "1d", "Infinity", "2026"), so validate the format first.
_PLAIN_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = _PLAIN_NUMBER_PATTERN + r"(?:[eE][+-]?[0-9]++)?\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
_DAY_FIRST_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"


def null_if_blank(text: str, blank_tokens: Sequence[str] = BLANK_TOKENS) -> str:
    """Return the text unchanged, or null if it is blank. A first-character check avoids trimming most values."""
    first_codes = sorted({ord(token[0]) for token in blank_tokens if token})
    may_be_blank = f"ascii({text}) <= 32 OR ascii({text}) >= 128 OR {is_in(f'ascii({text})', first_codes)}"
    return f"if(({may_be_blank}) AND array_contains({literal_array(blank_tokens)}, {trim(text)}), NULL, {text})"


def cell(position: str | int, blank_tokens: Sequence[str] = BLANK_TOKENS) -> str:
    """Return the value at a 0-based position in the row's ``cells``, or null if it is blank or out of bounds."""
    return null_if_blank(f"get(cells, {position})", blank_tokens)


def trim_cells(cells: str) -> str:
    """Trim each cell and replace blanks with null."""
    return f"transform(transform({cells}, c -> {trim('c')}), t -> if({is_in('t', BLANK_TOKENS)}, NULL, t))"


def is_number(text: str) -> str:
    return f"({trim(text)} RLIKE r'{_NUMBER_PATTERN}')"


def read_as(text: str, column_type: str) -> str:
    """Parse cell text as the given Spark type."""
    if column_type == "string":
        return text
    if column_type == "boolean":
        return case_when(
            [(is_in(text, TRUE_TOKENS), "true"), (is_in(text, FALSE_TOKENS), "false")]
        )
    return let("_trimmed", trim(text), parse_trimmed("_trimmed", column_type))


def parse_trimmed(column: str, column_type: str) -> str:
    """Parse a date or number like ``read_as``, but from an already trimmed column so that Spark can use codegen."""
    if column_type in ("date", "timestamp_ntz"):
        return _parse_datetime(column, column_type)
    if column_type in ("int", "bigint"):
        return _parse_integer(column, column_type)
    if column_type in ("float", "double"):
        return _parse_float(column, column_type)
    return _parse_decimal(column, column_type)


def _parse_datetime(text: str, column_type: str) -> str:
    iso_text = case_when(
        [
            (f"{text} RLIKE r'{_ISO_DATE_PATTERN}'", text),
            (
                f"{text} RLIKE r'{_DAY_FIRST_DATE_PATTERN}'",
                f"regexp_replace({text}, r'{_DAY_FIRST_DATE_PATTERN}', '$3-$2-$1')",
            ),
        ]
    )
    return f"try_cast({iso_text} AS {column_type})"


def _parse_float(text: str, column_type: str) -> str:
    value = f"try_cast(if({text} RLIKE r'{_NUMBER_PATTERN}', {text}, NULL) AS {column_type})"
    return f"if(abs({value}) < double('infinity'), {value}, NULL)"


def _parse_decimal(text: str, column_type: str) -> str:
    # Rounding 1E-99999999 would make the JVM compute that power of ten, so replace tiny values with 0 first.
    sanitized_text = case_when(
        [
            (rf"{text} RLIKE r'{_PLAIN_NUMBER_PATTERN}\z'", text),
            (
                f"{text} RLIKE r'{_NUMBER_PATTERN}'",
                f"if(abs(try_cast({text} AS double)) < 1e-40, '0', {text})",
            ),
        ]
    )
    return f"try_cast({sanitized_text} AS {column_type})"


def _parse_integer(text: str, column_type: str) -> str:
    """Parse an integer, returning null if rounding would change the value's significant digits."""
    is_integer = (
        f"{_significant_digits(text)} = {_significant_digits('string(_rounded)')}"
    )
    integer_expr = f"if({text} = string(_rounded) OR {is_integer}, try_cast(_rounded AS {column_type}), NULL)"
    return let("_rounded", _parse_decimal(text, "decimal(19,0)"), integer_expr)


def _significant_digits(number: str) -> str:
    return f"btrim(regexp_replace({number}, '[eE].*|[^0-9]', ''), '0')"
