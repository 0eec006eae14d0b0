"""Pseudonymization of personal data (PII) with keyed, realistic surrogates, using only Spark SQL functions.

Each entity gets a candidate derived from a keyed hash of its value. Names are replaced with names of the same gender
and script. Other values are randomized character by character within the same class and script, preserving their
format; card numbers and IBANs get valid check digits. A candidate that collides with a real value in the corpus or
another entity's surrogate is rejected and regenerated. The mapping is therefore one-to-one across the whole corpus,
which preserves coreference. If a format has too few possible values for that, later attempts use longer candidates.

Only mentions are shuffled. The texts are read a second time to substitute the surrogates.
"""

from __future__ import annotations

import string
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from finsheet.functions.sql import (
    case_when,
    is_in,
    let,
    literal,
    literal_array,
    aliased_columns,
    with_sql_columns,
)
from finsheet.llm.person_names import NAMES_BY_SCRIPT, NameLists
from finsheet.llm.personal_data import DIGIT_KINDS, NAME_KINDS, find_mentions
from finsheet.operators.lookup import Lookup
from finsheet.session import materialize, union_all

FORMAT_PRESERVING_ATTEMPTS = 4
MAX_ATTEMPTS = 40

# The first and last letter of each character class used for replacement, in addition to digits and ASCII letters.
_LETTER_RANGES = [
    "àö",
    "øÿ",
    "ÀÖ",
    "ØÞ",
    "αω",
    "ΑΡ",
    "ΣΩ",
    "ая",
    "АЯ",
    "את",
    "اغ",
    "في",
    "कह",
    "กฮ",
    "ぁん",
    "ァン",
]
_ALPHABETS = [string.digits, string.ascii_lowercase, string.ascii_uppercase] + [
    "".join(map(chr, range(ord(first), ord(last) + 1)))
    for first, last in _LETTER_RANGES
]
_HEX_ALPHABETS = [string.digits, "abcdef", "ABCDEF"]
# For scripts with too many letters to list, sample from a common subset.
_COMMON_LETTERS = {
    "Han": "安白陈德方高何华江金李林刘马明宁秦山孙唐王文吴夏杨叶张赵周朱",
    "Hangul": "가강경김나다도라마미민박서수아영오유윤이정준지진최하한현",
}


def replace_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Replace the personal data and secrets in each ``text``, and add a ``replacements`` column listing the changes.

    A replacement has the entity's ``kind``, the zero-based ``start`` and ``length`` of the mention in UTF-8 bytes of
    the original text, and the ``surrogate``. Original values are not returned.

    The same ``key`` gives an entity the same surrogate in every run, barring collisions. If omitted, the key is
    derived from the texts that contain personal data, so the result is reproducible only with access to those texts.

    Texts without personal data, including null and empty ones, are returned unchanged with no replacements. Ids do
    not affect the result, so they may be null or duplicated. Other columns are passed through.
    """
    text = "make_valid_utf8(CAST(row.text AS string))"
    rows = docs.select(struct("*").alias("row")).selectExpr(
        "row", f"sha2({text}, 256) AS digest"
    )
    mentions = materialize(find_mentions(rows.selectExpr("digest", f"{text} AS text")))
    mentions = mentions.withColumn("entity", expr(_entity_key("value")))
    entities = mentions.groupBy("entity").agg(
        *aliased_columns(kind="max(kind)", value="max(value)")
    )
    surrogates = Lookup(
        assign_surrogates(entities, _derive_key(mentions) if key is None else key),
        "entity",
    )

    mapped_mentions = surrogates.attach(
        mentions, "entity", ["digest", "start"], surrogate="surrogate"
    )
    replacement = f"struct(start, octet_length(mention) AS length, kind, {_match_mention_format()} AS surrogate)"
    spans_by_digest = materialize(
        mapped_mentions.groupBy("digest").agg(
            *aliased_columns(spans=f"sort_array(collect_list({replacement}))")
        )
    )
    rows = Lookup(spans_by_digest, "digest").attach(
        rows, "digest", ["row.doc_id"], spans="spans"
    )
    updated_columns = {
        "text": f"if(spans IS NULL, row.text, {let('bytes', f'CAST({text} AS binary)', _replace_spans())})",
        "replacements": "coalesce(spans, array())",
    }
    columns = {name: col("row")[name] for name in docs.columns} | {
        name: expr(sql) for name, sql in updated_columns.items()
    }
    return rows.select([column.alias(name) for name, column in columns.items()])


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Return a materialized table with a ``surrogate`` for each distinct ``entity`` (``kind``, ``value``).

    No two entities share a surrogate, and no surrogate equals an entity's real value.
    """
    inner_key, outer_key = (
        sha256(f"{purpose} {key}".encode()).hexdigest()
        for purpose in ("inner", "outer")
    )
    pending = entities = materialize(entities)
    assigned_batches = []
    for attempt in range(MAX_ATTEMPTS):
        seed = (
            f"sha2('{outer_key}' || sha2('{inner_key} {attempt} ' || entity, 256), 256)"
        )
        candidates = with_sql_columns(
            pending, surrogate=let("seed", seed, _generate_candidate(attempt))
        )
        keyed_candidates = candidates.selectExpr(
            f"{_entity_key('surrogate')} AS claim", "struct(entity, surrogate) AS by"
        )
        reserved_keys = union_all(
            [
                entities.selectExpr("entity AS claim"),
                *(batch.select("claim") for batch in assigned_batches),
            ]
        )
        accepted = (
            keyed_candidates.join(reserved_keys, "claim", "anti")
            .groupBy("claim")
            .agg(F.min("by").alias("by"))
        )
        assigned_batches.append(materialize(accepted.select("claim", "by.*")))
        pending = materialize(pending.join(assigned_batches[-1], "entity", "anti"))
        if pending.isEmpty():
            return union_all(assigned_batches).drop("claim")
    raise RuntimeError(
        f"some entities have no free surrogate after {MAX_ATTEMPTS} draws"
    )


def _entity_key(value: str) -> str:
    """Return SQL for the key that identifies an entity. A word has the same key as a given name or a family name."""
    return f"if({is_in('kind', NAME_KINDS)}, 'name', kind) || ' ' || {value}"


def _derive_key(mentions: DataFrame) -> str:
    parts = [
        f"bit_xor(bigint(conv(substring(digest, {start}, 15), 16, 10)))"
        for start in (1, 16, 31, 46)
    ]
    return str(tuple(mentions.select("digest").distinct().selectExpr(*parts).first()))


def _seeded_random_int(position: str | int, upper_bound: str | int) -> str:
    """Return SQL for a pseudorandom integer in [0, ``upper_bound``), determined by ``seed`` and ``position``."""
    return f"int(bigint(conv(substring(sha2(seed || ({position}), 256), 1, 12), 16, 10)) % ({upper_bound}))"


def _generate_candidate(attempt: int) -> str:
    pad_length = max(0, attempt - FORMAT_PRESERVING_ATTEMPTS + 1)
    padded_value = f"value || repeat('0', {pad_length})"
    email_without_tld = (
        rf"repeat('x', {pad_length}) || regexp_replace(value, '[^.]*$', '')"
    )
    cases = [
        (is_in("kind", NAME_KINDS), _name(attempt)),
        (
            "kind = 'email'",
            f"{_randomize_characters(email_without_tld)} || substring_index(value, '.', -1)",
        ),
        ("kind = 'ipv4'", _generate_ipv4_address(any_length=pad_length > 0)),
        ("kind IN ('ipv6', 'mac')", _randomize_characters("value", _HEX_ALPHABETS)),
        ("kind = 'street'", _generate_street_address(attempt)),
        (
            "kind = 'card'",
            _with_luhn_digit(
                f"left(value, 1) || {_randomize_characters('substring(value, 3)')}"
            ),
        ),
        (
            "kind = 'iban'",
            _build_iban("left(value, 2)", _randomize_characters("substring(value, 5)")),
        ),
        (
            "value RLIKE '^[0-9A-Fa-f]+$'",
            _randomize_characters(padded_value, _HEX_ALPHABETS),
        ),
    ]
    return case_when(cases, _randomize_characters(padded_value))


def _randomize_characters(text: str, alphabets: list[str] = _ALPHABETS) -> str:
    """Return SQL that randomizes each letter and digit within its character class, leaving the rest unchanged."""
    fallback_cases = [
        (rf"c RLIKE '\\p{{Is{script}}}'", literal(letters))
        for script, letters in _COMMON_LETTERS.items()
    ]
    fallback_cases += [
        (r"c RLIKE '\\p{IsCyrillic}'", literal("аеиоуыэюя")),
        (r"c RLIKE '\\p{IsGreek}'", literal("άέήίόύώ")),
        (r"c RLIKE '\\p{Lu}'", literal(string.ascii_uppercase)),
        (r"c RLIKE '\\p{L}'", literal(string.ascii_lowercase)),
    ]
    alphabet = f"coalesce(get(filter({literal_array(alphabets)}, listed -> contains(listed, c)), 0), {case_when(fallback_cases, 'c')})"
    random_char = let(
        "alphabet",
        alphabet,
        f"substring(alphabet, 1 + {_seeded_random_int('n', 'length(alphabet)')}, 1)",
    )
    return f"array_join(transform(split({text}, ''), (c, n) -> {random_char}), '')"


def _name(attempt: int) -> str:
    """Return SQL for a listed name of the same kind and script, or increasingly long synthetic names on retries."""

    def random_choice(words: str, position: str | int) -> str:
        choices = words.lower().split()
        return f"{literal_array(choices)}[{_seeded_random_int(position, len(choices))}]"

    def generate_for_script(names: NameLists) -> str:
        suffix = "_endings" if attempt else ""
        name_or_ending = case_when(
            (f"kind = '{kind}'", random_choice(getattr(names, kind + suffix), 0))
            for kind in NAME_KINDS
        )
        stem = f"array_join(transform(sequence(1, {attempt + 1}), n -> {random_choice(names.syllables, 'n')}), '')"
        return f"{stem} || {name_or_ending}" if attempt else name_or_ending

    script_cases = [
        (rf"value RLIKE '^\\p{{Is{script}}}'", generate_for_script(names))
        for script, names in NAMES_BY_SCRIPT.items()
    ]
    feminine_suffix = (
        "if(kind = 'family' AND value RLIKE '(ова|ева|ёва|ина|ая)$', 'а', '')"
    )
    return f"{case_when(script_cases, _randomize_characters(f'value || repeat(right(value, 1), {attempt})'))} || {feminine_suffix}"


def _generate_street_address(attempt: int) -> str:
    """Return SQL for a synthetic address with the same house number length, word count and street type."""
    syllables = NAMES_BY_SCRIPT["Latin"].syllables.split()
    syllable = f"{literal_array(syllables)}[{_seeded_random_int('100 * place + n', len(syllables))}]"
    min_number = "int(pow(10, length(word) - 1))"
    cases = [
        (
            "place = 0",
            f"string({min_number} + {_seeded_random_int(0, f'9 * {min_number}')})",
        ),
        ("place = size(words) - 1", "word"),
    ]
    word = case_when(
        cases, f"array_join(transform(sequence(1, {attempt + 3}), n -> {syllable}), '')"
    )
    return let(
        "words",
        "split(value, ' ')",
        f"array_join(transform(words, (word, place) -> {word}), ' ')",
    )


def _generate_ipv4_address(any_length: bool) -> str:
    """Return SQL for an IPv4 address that keeps the digit count of each octet of ``value``, unless ``any_length``."""
    length_cases = [
        ("length(part) = 1", f"1 + {_seeded_random_int('n', 9)}"),
        ("length(part) = 2", f"10 + {_seeded_random_int('n', 90)}"),
    ]
    octet = (
        f"1 + {_seeded_random_int('n', 254)}"
        if any_length
        else case_when(length_cases, f"100 + {_seeded_random_int('n', 155)}")
    )
    return (
        f"array_join(transform(split(value, '[.]'), (part, n) -> string({octet})), '.')"
    )


def _with_luhn_digit(digits: str) -> str:
    weighted = "transform(split(reverse(body), ''), (d, n) -> int(d) + if(n % 2 = 0, int(d) - 9 * (int(d) div 5), 0))"
    return let(
        "body",
        digits,
        f"body || pmod(-aggregate({weighted}, 0L, (total, d) -> total + d), 10)",
    )


def _build_iban(country: str, account: str) -> str:
    """Return SQL for an IBAN with ISO 7064 check digits: moving its first four characters to the end gives 1 mod 97."""
    numbers = (
        f"transform(split(body || {country} || '00', ''), c -> int(conv(c, 36, 10)))"
    )
    remainder = f"aggregate({numbers}, 0, (rest, number) -> (rest * if(number < 10, 10, 100) + number) % 97)"
    return let(
        "body", account, f"{country} || lpad(string(98 - {remainder}), 2, '0') || body"
    )


def _match_mention_format() -> str:
    """Return SQL that formats ``surrogate`` with the separators and letter case of ``mention``."""
    with_separators = "zip_with(split(mention, '[0-9A-Z]'), split(surrogate, ''), (between, c) -> concat_ws('', between, c))"
    case_matched = "zip_with(split(surrogate, ''), split(mention, ''), (c, was) -> if(was != lower(was), upper(c), c))"
    format_cases = [
        (is_in("kind", [*DIGIT_KINDS, "iban"]), f"array_join({with_separators}, '')"),
        ("kind = 'secret' OR mention = lower(mention)", "surrogate"),
        ("mention = upper(mention)", "upper(surrogate)"),
        (is_in("kind", [*NAME_KINDS, "street"]), "initcap(surrogate)"),
    ]
    return case_when(format_cases, f"array_join({case_matched}, '')")


def _replace_spans() -> str:
    """Return SQL that replaces the ``spans`` in ``bytes``. Byte offsets allow constant-time slicing."""
    previous_end = "int(if(n = 0, 0, spans[n - 1].start + spans[n - 1].length))"
    unchanged_bytes = f"substring(bytes, {previous_end} + 1, int(coalesce(get(spans, n).start, length(bytes))) - {previous_end})"
    segment = (
        f"concat_ws('', CAST({unchanged_bytes} AS string), get(spans, n).surrogate)"
    )
    return f"array_join(transform(sequence(0, size(spans)), n -> {segment}), '')"
