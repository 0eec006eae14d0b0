"""Unicode-aware text expressions. Spark's built-in ``trim`` and ``\\s`` handle only ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, pandas_udf, when
from pyspark.sql.types import StringType

from finsheet.functions.sql import any_of, let, literal

# Text containing only Latin letters, with or without precomposed accents, is already in NFC.
_NFC_CANDIDATE_PATTERN = r"[^\x{0}-\x{2FF}\x{1E00}-\x{1EFF}]"

# Characters with the Unicode White_Space property: Python's whitespace, excluding four control characters.
WHITESPACE_CHARS = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def trim(text: str) -> str:
    return f"btrim({text}, '{WHITESPACE_CHARS}')"


def normalize_code(code: str) -> str:
    """Trim and uppercase a manually entered code for comparison."""
    return f"upper({trim(code)})"


def normalize_text(text: str) -> str:
    """Lowercase and trim text, collapsing consecutive whitespace to a single space."""
    return f"trim(regexp_replace(lower({text}), r'{WHITESPACE_PATTERN}+', ' '))"


def first_word(text: str) -> str:
    return f"regexp_substr({text}, r'[^{WHITESPACE_PATTERN}]+')"


def contains_any(text: str, phrases: Iterable[str]) -> str:
    return let(
        "_text",
        text,
        any_of(f"contains(_text, {literal(phrase)})" for phrase in phrases),
    )


def is_uppercase(text: str) -> str:
    """Check that text has at least one uppercase letter and no lowercase letters."""
    return rf"({text} RLIKE r'\p{{Lu}}' AND NOT {text} RLIKE r'\p{{Ll}}')"


def normalize_nfc(column: str | Column) -> Column:
    """Normalize to Unicode NFC. Spark has no built-in for this, so text that may change goes through a pandas UDF."""
    text = col(column) if isinstance(column, str) else column
    nfc_udf = pandas_udf(lambda series: series.str.normalize("NFC"), StringType())
    return coalesce(nfc_udf(when(text.rlike(_NFC_CANDIDATE_PATTERN), text)), text)
