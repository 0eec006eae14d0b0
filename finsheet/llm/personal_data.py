"""Detect personally identifiable information (PII) and secrets in text using only Spark SQL functions.

Structured values are matched by regex, and secrets also by a preceding keyword. A person's name is detected as a title
or common given name followed by capitalised words; each word of that name is then matched anywhere in the same text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from finsheet.functions.sql import case_when, is_in, let, literal, with_sql_columns
from finsheet.llm.person_names import FEMALE_TITLES, MALE_TITLES, NEUTRAL_TITLES, listed

DIGIT_KINDS = ("card", "national_id", "phone")
NAME_KINDS = ("female", "male", "family")

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_WHOLE_NUMBER_START = r"(?<!\d[.,-])"
_WHOLE_NUMBER_END = r"(?![.,-]\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_SECRET_KEYWORD = r"(?i:password|passwd|pwd|passphrase|secret|token|(?:api|access|secret|private)[_-]?key)"
# Without quotes or an equals sign, require a digit in the value to avoid false positives like "the secret: patience".
_SECRET_PREFIX = rf"""(?:{_SECRET_KEYWORD}["']? *(?:[=:] *["']|= *|: *(?=[^\s\d]{{0,64}}\d))|Bearer +(?=\S{{16}}))"""
# API key prefixes of well-known services.
_KEY_PREFIX = "(?:AIza|gh[pousr]_|github_pat_|glpat-|sk-|[sr]k_live_|xox[abprs]-)"
_URL_USER = r"[a-z][a-z0-9+]{1,15}+://[^\s:/@]{0,64}+:"
_PEM_BREAK = r"(?:\s|\\[rn])++"
_BASE64 = "[A-Za-z0-9+/=]"
_PEM_HEADER = f"-----BEGIN [A-Z ]{{0,16}}PRIVATE KEY-----{_PEM_BREAK}"
_SECRET_PATTERNS = [
    rf"""{_SECRET_PREFIX}(?!-----BEGIN)[^\s"',;]{{6,}}(?<![.)])""",
    "(?:AKIA|ASIA)[0-9A-Z]{16}",
    rf"{_KEY_PREFIX}[\w-]{{20,}}+",
    r"(?<![_-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
    rf"""{_URL_USER}[^\s"',/@]{{3,128}}+(?=@)""",
    rf"{_PEM_HEADER}{_BASE64}{{32,}}+(?:{_PEM_BREAK}(?:{_BASE64}{{32,}}+|{_BASE64}++(?={_PEM_BREAK}-----END)))*+",
]
_TITLES = [*FEMALE_TITLES, *MALE_TITLES, *NEUTRAL_TITLES]
_TITLE = rf"(?:{'|'.join(_TITLES)})\.?"
_CAPITALISED_WORD = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}++"
_STREET_TYPE = "(?:Ave|Avenue|Blvd|Boulevard|Lane|Rd|Road|Street)"

# Listed in order of precedence. A match must not be preceded or followed by a letter or digit.
_PII_PATTERNS = {
    "secret": "|".join(_SECRET_PATTERNS),
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4} ?\d{4}(?: ?[A-Z0-9]{4}){0,5}(?: ?\d{1,3})?)",
    "ipv6": rf"(?<!:)(?=[0-9A-Fa-f]{{4}}:)(?:(?:{_HEXTET}:){{7}}|(?:{_HEXTET}:){{1,6}}:(?:{_HEXTET}:){{0,5}}){_HEXTET}",
    "mac": "(?<![0-9A-Fa-f]{2}:)(?:[0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}(?!:[0-9A-Fa-f])",
    "street": rf"(?=\d){_WHOLE_NUMBER_START}[1-9]\d{{0,4}}+(?: {_CAPITALISED_WORD}){{1,3}} {_STREET_TYPE}",
    "ipv4": rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "card": rf"(?=\d){_WHOLE_NUMBER_START}(?:\d{{15,16}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}})"
    + _WHOLE_NUMBER_END,
    "national_id": rf"(?=\d){_WHOLE_NUMBER_START}\d{{3}}-\d\d-\d{{4}}{_WHOLE_NUMBER_END}",
    "phone": rf"(?=[\d(+]){_WHOLE_NUMBER_START}(?:\+1[ .-]?|1-)?(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}(?!-\d)"
    r"|\+(?=(?:[ .()-]{0,2}\d){9})\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}",
}
# Prefixes of a match that are excluded from the mention, such as a secret keyword, vendor prefix or country code.
_PREFIX_PATTERNS = {
    "secret": f"^(?:{_SECRET_PREFIX}|AKIA|ASIA|{_KEY_PREFIX}|eyJ|{_URL_USER}|{_PEM_HEADER})",
    "phone": r"^(?:\+\d{1,3}(?=\D)|\+\d|1-)",
}
# Fail fast on plain words followed by whitespace: they make up most prose and cannot start any PII pattern.
_PLAIN_WORD_GUARD = r"(?!\p{L}*+[.,]?[ \n](?![ =:])(?<!Bearer ))"
_ANY_PII_PATTERN = (
    f"{_START}{_PLAIN_WORD_GUARD}(?:{'|'.join(_PII_PATTERNS.values())}){_END}"
)
_PERSON_NAME_PATTERN = (
    rf"(?=[\p{{Lu}}гκ])(?=[\p{{L}}-]{{2,20}}+\.? \p{{Lu}}){_START}"
    rf"(?:{_TITLE}|{'|'.join(listed('female') + listed('male'))})(?: {_TITLE}(?= ))?(?:[ -]{_CAPITALISED_WORD}){{1,3}}{_END}"
)


def find_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per PII mention in each distinct ``text``, where ``digest`` identifies the text.

    Each row has the ``digest``, the verbatim ``mention``, its ``start`` (a zero-based UTF-8 byte offset), and the
    ``kind`` and normalised ``value`` shared by all mentions of the same entity. Mentions never overlap.
    """
    full_names = f"regexp_extract_all(text, {literal(_PERSON_NAME_PATTERN)}, 0)"
    name_parts = f"array_distinct(flatten(transform(array_distinct({full_names}), person -> {_split_person_name('person')})))"
    pattern_with_names = f"{literal(f'{_ANY_PII_PATTERN}|{_START}(?:')} || {_regex_alternation('names.word')} || {literal(f'){_END}')}"
    matches = case_when(
        [("size(names) = 0", _extract_matches(literal(_ANY_PII_PATTERN)))],
        let("any", pattern_with_names, _extract_matches("any")),
    )
    mentions = texts.selectExpr(
        "digest", f"posexplode({let('names', name_parts, matches)}) AS (place, match)"
    )
    mentions = mentions.select("digest", "place", "match.*").distinct()

    prefix = case_when(
        [
            (f"kind = '{kind}'", f"regexp_extract(text, {literal(pattern)}, 0)")
            for kind, pattern in _PREFIX_PATTERNS.items()
        ]
    )
    end_offset = F.sum(expr("gap + octet_length(text)")).over(
        Window.partitionBy("digest").orderBy("place")
    )
    mentions = with_sql_columns(
        mentions.withColumn("end", end_offset),
        mention=f"substring(text, length(coalesce({prefix}, '')) + 1)",
    )
    normalisation_rules = [
        (is_in("kind", DIGIT_KINDS), "regexp_replace(mention, '[^0-9]', '')"),
        ("kind = 'iban'", "replace(mention, ' ')"),
        ("kind = 'secret'", "mention"),
    ]
    value = case_when(normalisation_rules, "lower(mention)")
    return mentions.selectExpr(
        "digest",
        "end - octet_length(mention) AS start",
        "mention",
        "kind",
        f"{value} AS value",
    )


def _extract_matches(pattern: str) -> str:
    """Build SQL that extracts each match in ``text`` with its kind and the ``gap`` in bytes since the previous match.

    Only secret patterns require trailing context, so a match that is not a name and matches no pattern in isolation
    is classified as a secret.
    """
    kind_rules = [
        (f"hit RLIKE {literal(f'^(?:{pii_pattern})$')}", literal(kind))
        for kind, pii_pattern in _PII_PATTERNS.items()
    ]
    kind = case_when(
        kind_rules,
        "coalesce(get(names.kind, int(array_position(spelled, upper(hit))) - 1), 'secret')",
    )
    match_struct = (
        f"named_struct('text', hit, 'kind', {kind}, 'gap', octet_length(gaps[n]))"
    )
    matches = let(
        "gaps",
        f"split(text, {pattern})",
        f"transform(hits, (hit, n) -> {match_struct})",
    )
    matches = let("spelled", "transform(names.word, word -> upper(word))", matches)
    return let(
        "hits",
        f"regexp_extract_all(text, {pattern}, 0)",
        case_when([("size(hits) > 0", matches)]),
    )


def _split_person_name(full_name: str) -> str:
    """Build SQL that splits a name into words, drops titles, and labels each word as a female, male or family name."""
    female_names = listed("female")
    male_names = listed("male")
    is_last = "n = size(words) - 1"
    kind_rules = [
        (f"{is_last} AND (n > 1 OR NOT {is_in('words[0]', _TITLES)})", "'family'"),
        (is_in("word", female_names), "'female'"),
        (is_in("word", male_names), "'male'"),
        (is_last, "'family'"),
        (is_in("words[0]", female_names + FEMALE_TITLES), "'female'"),
        (is_in("words[0]", male_names + MALE_TITLES), "'male'"),
    ]
    name_parts = f"transform(words, (word, n) -> named_struct('word', word, 'kind', {case_when(kind_rules, literal('family'))}))"
    return let(
        "words",
        f"split({full_name}, '[. -]+')",
        f"filter({name_parts}, name -> NOT {is_in('name.word', _TITLES)})",
    )


def _regex_alternation(words: str) -> str:
    """Build SQL for a regex alternation of the words and their uppercase forms. Assumes no regex metacharacters."""
    return let("listed", f"array_join({words}, '|')", "listed || '|' || upper(listed)")
