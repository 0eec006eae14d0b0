"""Encode texts word by word, caching the ids so that repeated words are not encoded again.

Ids are *packed* into one binary value per text as little-endian unsigned 32-bit integers. This matches the training
file layout (readable with ``numpy.frombuffer(ids, "<u4")``), and Spark can measure, slice and hash it without decoding.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from finsheet.llm.batches import from_flat_bytes, to_flat_bytes

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

CACHED_WORDS = 400_000
MAX_CACHED_WORD_BYTES = 48

EncodeWords = Callable[[list[str]], Iterable[bytes]]
"""A function that returns the packed ids of each word."""

_SPACE, _LETTER, _MARK = 1, 2, 3
_CHAR_CLASSES = {
    _SPACE: string.whitespace,
    _LETTER: string.ascii_letters,
    _MARK: '!"#$%&()*,.:;?',
}
_CHAR_CLASS_BY_BYTE = bytes(
    sum(char_class for char_class, chars in _CHAR_CLASSES.items() if chr(byte) in chars)
    for byte in range(256)
)

_worker_cache: dict[str, tuple[EncodeWords, dict[str, bytes]]] = {}


class WordwiseEncoder:
    """Encode texts as packed ids. Each word's encoding must depend only on the word and its leading whitespace.

    ``encoder_factory`` runs once per Python worker. The worker reuses the encoder and a bounded cache across tasks.
    """

    def __init__(self, encoder_factory: Callable[[], EncodeWords]):
        self._load = encoder_factory
        self._name = uuid.uuid4().hex

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, first_word_indices = split_words(texts)
        words = words.dictionary_encode()
        distinct_words = (
            words.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        ids = pa.array(self._ids(distinct_words), pa.large_binary())
        data, offsets = to_flat_bytes(ids.take(words.indices))
        return from_flat_bytes(data, offsets[first_word_indices])

    def _ids(self, words: list[str]) -> list[bytes]:
        if self._name not in _worker_cache:
            _worker_cache.clear()
            _worker_cache[self._name] = self._load(), {}
        encode, cache = _worker_cache[self._name]
        ids = list(map(cache.get, words))
        cache_misses = [i for i, cached in enumerate(ids) if cached is None]
        for i, encoded in zip(
            cache_misses, encode([words[i] for i in cache_misses]), strict=True
        ):
            ids[i] = encoded
            if len(words[i].encode()) <= MAX_CACHED_WORD_BYTES:
                cache[words[i]] = encoded
        if len(cache) > CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(len(cache) - CACHED_WORDS * 3 // 4):
                cache.popitem()
        return ids


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where ASCII whitespace follows a word or a punctuation mark follows an ASCII letter.

    Returns a flat array of segments and each text's offset into that array.
    """
    data, offsets = to_flat_bytes(texts)
    char_classes = np.frombuffer(
        data.tobytes().translate(_CHAR_CLASS_BY_BYTE), np.uint8
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (char_classes[1:] == _MARK) & (char_classes[:-1] == _LETTER)
    word_ends = (
        np.flatnonzero((char_classes[1:] == _SPACE) & (char_classes[:-1] != _SPACE)) + 1
    )
    # Non-ASCII whitespace in UTF-8 is 2 bytes starting with C2 or 3 starting with E1-E3. Never split after these.
    second_last = data[np.maximum(word_ends - 2, 0)]
    third_last = data[np.maximum(word_ends - 3, 0)]
    is_boundary[
        word_ends[(second_last != 0xC2) & ((third_last < 0xE1) | (third_last > 0xE3))]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_flat_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def survives_splitting(added_token: dict) -> bool:
    """Return whether a tokenizer's added token matches at the same positions before and after word splitting."""
    content = added_token["content"]
    needs_context = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return (
        not needs_context
        and content == content.strip()
        and len(split_words(pa.array([content]))[0]) == 1
    )
