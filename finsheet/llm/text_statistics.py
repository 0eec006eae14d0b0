"""Document-level text statistics that need no vocabulary, so they apply to any whitespace-delimited language."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maps a Unicode category, or its first letter, to a character class. Unlisted categories map to "other".
_UNICODE_CATEGORY_TO_CLASS = {
    "Lu": "upper",
    "L": "lower",
    "M": "lower",
    "N": "digit",
    "Z": "space",
    "P": "symbol",
    "S": "symbol",
}
_PROSE_CHARS_BY_CLASS = {
    "stop": ".。",
    "exclamation": "!?",
    "pause": ",;:'\"()-’“”，、",
    "space": "\t\r\v\f",
    "newline": "\n",
}
CHARACTER_CLASSES = list(
    dict.fromkeys(
        [*_UNICODE_CATEGORY_TO_CLASS.values(), *_PROSE_CHARS_BY_CLASS, "other"]
    )
)

STATISTIC_NAMES = [
    *(f"{char_class}_share" for char_class in CHARACTER_CLASSES),
    *(
        f"{unit}_{statistic}"
        for unit in ("word", "line")
        for statistic in (
            "log_count",
            "log_mean_length",
            "short_share",
            "repeated_share",
            "top_share",
            "stutter_share",
        )
    ),
]

SHORT_WORD, SHORT_LINE = 3, 30


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a row of statistics per non-null text, in ``STATISTIC_NAMES`` order. Empty text gives all zeros."""
    words = pc.utf8_split_whitespace(texts)
    lines = pc.split_pattern(texts, "\n")
    return np.c_[
        _compute_character_ratios(texts),
        _compute_unit_statistics(words, SHORT_WORD),
        _compute_unit_statistics(lines, SHORT_LINE),
    ]


@cache
def _build_character_class_table() -> np.ndarray:
    categories = list(
        map(sys.intern, map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    )
    class_by_category = {
        name: CHARACTER_CLASSES.index(
            _UNICODE_CATEGORY_TO_CLASS.get(name)
            or _UNICODE_CATEGORY_TO_CLASS.get(name[0], "other")
        )
        for name in set(categories)
    }
    class_table = np.fromiter(map(class_by_category.get, categories), np.uint8)
    for name, chars in _PROSE_CHARS_BY_CLASS.items():
        class_table[list(map(ord, chars))] = CHARACTER_CLASSES.index(name)
    return class_table


def _compute_character_ratios(texts: pa.Array) -> np.ndarray:
    class_table = _build_character_class_table()
    encoded_texts = (
        np.frombuffer(text.encode("utf-32-le"), "<u4") for text in texts.to_pylist()
    )
    counts = np.array(
        [
            np.bincount(class_table.take(code_points), minlength=len(CHARACTER_CLASSES))
            for code_points in encoded_texts
        ]
    )
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _compute_unit_statistics(unit_lists: pa.Array, max_short_length: int) -> np.ndarray:
    """Compute count, length and repetition (overall and consecutive) for each text's non-empty words or lines."""
    units = unit_lists.flatten().dictionary_encode()
    row_ids = np.repeat(np.arange(len(unit_lists)), unit_lists.value_lengths())
    codes = units.indices.to_numpy()
    lengths = pc.utf8_length(units.dictionary).to_numpy()[codes]
    row_ids = row_ids[lengths > 0]
    codes = codes[lengths > 0]
    lengths = lengths[lengths > 0]
    packed_keys = row_ids << 32 | codes
    distinct_keys, occurrences = np.unique(packed_keys, return_counts=True)
    max_repeats = np.zeros(len(unit_lists), np.int64)
    np.maximum.at(max_repeats, distinct_keys >> 32, occurrences - 1)

    def sum_per_text(
        row_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, values, len(unit_lists))

    unit_counts = sum_per_text(row_ids)
    consecutive_repeats = sum_per_text(row_ids[1:][packed_keys[1:] == packed_keys[:-1]])
    numerators = np.c_[
        sum_per_text(row_ids[lengths <= max_short_length]),
        unit_counts - sum_per_text(distinct_keys >> 32),
        max_repeats,
        consecutive_repeats,
    ]
    denominators = np.maximum(unit_counts, 1)
    return np.c_[
        np.log1p(unit_counts),
        np.log1p(sum_per_text(row_ids, lengths) / denominators),
        numerators / denominators[:, None],
    ]
