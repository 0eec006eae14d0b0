"""Byte-level BPE encoding and decoding that matches the ``tokenizers`` library for the same tokenizer file.

A word is stored as two contiguous arrays: its tokens, and the merge rank of each adjacent token pair. Each step
scans for the lowest rank, merges that pair, and updates the ranks on both sides. This is faster than more complex
data structures for words of typical length. It is quadratic, though, so the rare word longer than
``SHORT_WORD_BYTES`` uses a heap to apply the same merges in the same order.
"""

from __future__ import annotations

import heapq
import json
import struct
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers.pre_tokenizers import ByteLevel

from finsheet.llm.batches import (
    apply_arrow_udf,
    from_flat_bytes,
    to_flat_bytes,
    sanitize_text,
)
from finsheet.llm.tokenizing import read_tokenizer
from finsheet.llm.words import ID_BYTES, ID_TYPE, WordwiseEncoder, survives_splitting

SHORT_WORD_BYTES = 128

_NO_MERGE = 2**30
# The pre-tokenization pattern that byte-level tokenizers apply before merging.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Up to the end of Cyrillic, all current Unicode versions agree on what is a letter or a number.
_MAX_STABLE_UNICODE_CHAR = "ԯ"
# The vocabulary maps printable bytes to themselves and all other bytes, in order, to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_CHAR = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
    byte: chr(0x100 + offset)
    for offset, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_CHAR_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHAR.items()}


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a packed ``token_ids`` column by encoding each full text with a byte-level BPE tokenizer file.

    No special tokens are inserted, but any that appear literally in the text get their own id. Null or empty text
    produces no ids. Rows are encoded independently, so duplicates are preserved and other columns can be of any type.
    """
    definition_bc = docs.sparkSession.sparkContext.broadcast(
        _read_tokenizer_definition(docs, tokenizer_path)
    )
    encoder = WordwiseEncoder(
        lambda: MergeRules(json.loads(definition_bc.value)).encode_all
    )
    return docs.withColumn(
        "token_ids", apply_arrow_udf(docs, encoder, "binary", sanitize_text())
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` text column from each row's packed ``token_ids``, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_table_bc = df.sparkSession.sparkContext.broadcast(
        _build_decode_table(json.loads(_read_tokenizer_definition(df, tokenizer_path)))
    )

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        id_bytes, row_offsets = to_flat_bytes(packed_ids)
        text_bytes, token_offsets = to_flat_bytes(
            decode_table_bc.value.take(
                id_bytes.view(ID_TYPE).clip(max=len(decode_table_bc.value) - 1)
            )
        )
        raw_texts = from_flat_bytes(
            text_bytes, token_offsets[row_offsets // ID_BYTES]
        ).to_pylist()
        return pa.array(
            [raw_text.decode(errors="replace") for raw_text in raw_texts], pa.string()
        )

    return df.withColumn(
        "decoded",
        apply_arrow_udf(df, decode_batch, "string", coalesce("token_ids", lit(b""))),
    )


class MergeRules:
    """The BPE merge rules of a vocabulary, with tokens represented by their ids."""

    def __init__(self, definition: dict):
        vocabulary = definition["model"]["vocab"]
        merges = definition["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._merged = [vocabulary[left + right] for left, right in pairs]
        self._byte_ids = [vocabulary[_BYTE_TO_CHAR[byte]] for byte in range(256)]
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        added_tokens_pattern = "|".join(
            map(regex.escape, sorted(self._added, key=len, reverse=True))
        )
        self._at_added_tokens = regex.compile(f"({added_tokens_pattern or '(?!)'})")

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            ids = []
            for segment in self._at_added_tokens.split(text):
                if segment in self._added:
                    ids.append(self._added[segment])
                    continue
                for word in _pretokenize(segment):
                    tokens = [self._byte_ids[byte] for byte in word.encode()]
                    ids += (
                        self._merge_short(tokens)
                        if len(tokens) <= SHORT_WORD_BYTES
                        else self._merge_long(tokens)
                    )
            yield struct.pack(f"<{len(ids)}I", *ids)

    def _merge_short(self, tokens: list[int]) -> list[int]:
        get_rank = self._ranks.get
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(min_rank)
            tokens[pos] = self._merged[min_rank]
            del tokens[pos + 1], ranks[pos]
            if pos > 0:
                ranks[pos - 1] = get_rank((tokens[pos - 1], tokens[pos]), _NO_MERGE)
            if pos < len(ranks):
                ranks[pos] = get_rank((tokens[pos], tokens[pos + 1]), _NO_MERGE)
        return tokens

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Apply merges using a heap and a doubly linked list. None marks removed tokens and the end of the word."""
        tokens = [*tokens, None]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap = sorted(
            (self._ranks[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in self._ranks
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if self._ranks.get((tokens[pos], tokens[right])) != rank:
                continue
            tokens[pos], tokens[right] = self._merged[rank], None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (pair := (tokens[left], tokens[right])) in self._ranks:
                    heapq.heappush(heap, (self._ranks[pair], left))
        return [token for token in tokens if token is not None]


def _pretokenize(text: str) -> list[str]:
    """Split text into words, using the Unicode tables of ``tokenizers`` for text outside the stable range."""
    if text.isascii() or max(text) <= _MAX_STABLE_UNICODE_CHAR:
        return _PRETOKENIZE_PATTERN.findall(text)
    return [
        text[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def _read_tokenizer_definition(df: DataFrame, path: str) -> str:
    content = read_tokenizer(df.sparkSession, path)
    definition = json.loads(content)
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            definition["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, unsupported_options))
        )
        and all(map(survives_splitting, definition["added_tokens"]))
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return content


def _build_decode_table(definition: dict) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty entry for out-of-vocabulary ids."""
    added_tokens = {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    vocab_tokens = (
        (token_id, token)
        for token, token_id in definition["model"]["vocab"].items()
        if token_id not in added_tokens
    )
    id_to_bytes = {
        token_id: bytes(map(_CHAR_TO_BYTE.get, token))
        for token_id, token in vocab_tokens
    } | added_tokens
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)],
        pa.large_binary(),
    )
