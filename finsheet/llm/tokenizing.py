"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from finsheet.llm.words import EncodeWords, WordwiseEncoder, survives_splitting
from finsheet.sources.files import Folder

# Tokenizer steps for which encoding a text is equivalent to concatenating the encodings of its words.
_WORDWISE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
# The steps above never split a run of these Latin letters, and they transform each letter independently.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LETTERS}]+")


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read tokenizer JSON from a local path on the submitting machine or a URI that Spark can read."""
    folder, _, filename = (
        path if "://" in path else f"file://{os.path.abspath(path)}"
    ).rpartition("/")
    return Folder(spark, folder).read_text(filename)


def make_text_encoder(spark: SparkSession, path: str) -> Callable[[pa.Array], pa.Array]:
    """Return an executor-side function that encodes texts as packed ids, without truncating or adding special tokens.

    The tokenizer is broadcast, so executors do not need a copy of the file. If its steps are known to operate on each
    word independently, the library is called only for words missing from the worker's cache.
    """
    broadcast_json = spark.sparkContext.broadcast(read_tokenizer(spark, path))
    if _is_wordwise(json.loads(broadcast_json.value)):
        return WordwiseEncoder(lambda: _make_word_encoder(_load(broadcast_json.value)))

    def encode_texts(texts: pa.Array) -> pa.Array:
        tokenizer = _load(broadcast_json.value)
        return pa.array(
            [_encode(tokenizer, text) for text in texts.to_pylist()], pa.binary()
        )

    return encode_texts


def _load(tokenizer_json: str) -> Tokenizer:
    # Disable tokenizer parallelism because Spark already runs one worker per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_token_ids(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
    )


def _make_word_encoder(tokenizer: Tokenizer) -> EncodeWords:
    """Build a word encoder that preprocesses plain words with a translation table.

    This bypasses normalization and pre-tokenization, which cost twice as much as the model itself.
    """

    def preprocess(word: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        return tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]

    translation_table = str.maketrans(
        {letter: preprocess(letter) for letter in _LETTERS}
        | {" ": preprocess(" a")[:-1]}
    )
    tokenize = tokenizer.model.tokenize

    def encode_words(words: list[str]) -> Iterator[bytes]:
        for word in words:
            if _PLAIN_WORD_PATTERN.fullmatch(word):
                yield _pack_token_ids(
                    [token.id for token in tokenize(word.translate(translation_table))]
                )
            else:
                yield _encode(tokenizer, word)

    return encode_words


def _is_wordwise(config: dict) -> bool:
    pre_tokenizers = _flatten_steps(config["pre_tokenizer"], "pretokenizers")
    steps = _flatten_steps(config["normalizer"], "normalizers") + pre_tokenizers
    return (
        all(
            any(supported.items() <= step.items() for supported in _WORDWISE_STEPS)
            for step in steps
        )
        and any(step.get("use_regex", True) for step in pre_tokenizers)
        and all(
            survives_splitting(token) and not token["content"].isalpha()
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    return step.get(children_key, [step]) if step else []
