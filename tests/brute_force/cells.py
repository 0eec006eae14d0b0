"""Reference implementation of cell parsing, using the Python standard library."""

import math
import re
import unicodedata
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

SEPARATORS = "".join(
    char
    for char in map(chr, range(0x10000))
    if unicodedata.category(char).startswith("Z")
)
SPACES = "\t\n\v\f\r\x85" + SEPARATORS
HIGH_PRECISION_CONTEXT = Context(prec=200, rounding=ROUND_HALF_UP)


def trim(text):
    return None if text is None else text.strip(SPACES)


def norm(text):
    return None if text is None else trim(text).upper()


def words(text):
    return [word for word in re.split(f"[{SPACES}]+", text) if word]


def cell(cells, index):
    if index is None or index >= len(cells):
        return None
    is_blank = trim(cells[index]) in (
        None,
        "",
        "N/A",
        "NULL",
        "null",
        "None",
        "nan",
        "-",
    )
    return None if is_blank else cells[index]


def parse_number(text):
    is_number = text is not None and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", trim(text), re.ASCII
    )
    return Decimal(trim(text)) if is_number else None


def round_decimal(value, precision=28, scale=2):
    """Round half away from zero, returning None if the result overflows the given precision and scale."""
    if value is None:
        return None
    value = Decimal(repr(value)) if isinstance(value, float) else Decimal(value)
    if value and value.adjusted() > precision:
        return None
    value = value.quantize(Decimal(1).scaleb(-scale), context=HIGH_PRECISION_CONTEXT)
    return value if value.copy_abs() < 10 ** (precision - scale) else None


def parse_timestamp(text):
    formats_by_pattern = {
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
        r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d": "%Y-%m-%d %H:%M:%S",
        r"\d\d?/\d\d?/\d{4}": "%d/%m/%Y",
    }
    for pattern, date_format in formats_by_pattern.items():
        if text is not None and re.fullmatch(pattern, trim(text), re.ASCII):
            try:
                return datetime.strptime(trim(text), date_format)
            except ValueError:
                return None
    return None


def cast_text(text, dtype):
    if dtype == "text" or dtype.startswith("varchar"):
        return text
    if dtype == "date":
        return parse_timestamp(text) and parse_timestamp(text).date()
    value = parse_number(text)
    if value is None:
        return None
    if dtype == "float":
        return float(value) if math.isfinite(float(value)) else None
    if dtype in ("integer", "bigint"):
        limit = 2**31 if dtype == "integer" else 2**63
        return (
            int(value)
            if -limit <= value < limit and value == value.to_integral_value()
            else None
        )
    return round_decimal(value, *map(int, re.findall(r"\d+", dtype)))
