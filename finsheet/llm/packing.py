"""Harmonic bin packing of documents into training sequences (Lee and Lee, JACM 1985).

A chunk with length in (capacity / (k + 1), capacity / k] belongs to size class k, and every sequence of that class
holds exactly k chunks. Each worker therefore needs only one open sequence per class and no data from other workers:
there is no shuffle, and memory is bounded by ``num_classes * capacity`` tokens.

On its own, this rule wastes up to 1 / (k + 1) of a sequence. To reduce that, documents are first split into chunks
that nearly fill the slots of their size classes, whenever a split saves enough padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from finsheet.llm.batches import iter_bounded_slices, sanitize_text
from finsheet.llm.tokenizing import make_text_encoder
from finsheet.llm.words import ID_BYTES
from finsheet.session import ship_library

IDS_PER_BATCH = 2**20

SEQUENCE_SCHEMA = """sequence_id bigint, size_class int, n_tokens bigint, token_ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""


class Chunk(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 4096,
    num_classes: int = 64,
    cut_cost: float = 16,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per sequence.

    Each row holds the packed ``token_ids`` and their chunk metadata in ``pieces``. Documents are encoded with the
    ``tokenizer`` file and terminated with ``end_id``, and every token belongs to exactly one chunk. Beyond the splits
    required by ``capacity``, a document is split only if that saves more than ``cut_cost`` padding tokens; pass
    infinity to keep every document that fits intact. ``size_class`` is k for a sequence of k chunks, ``num_classes``
    for one filled with the shortest chunks, and null for one repacked from a worker's partially filled sequences.

    Null or empty text is encoded as just ``end_id``. Rows with a null or duplicate ``doc_id`` are packed normally.
    Other columns are ignored, and empty input gives empty output. Packing is deterministic across task retries.
    """
    if capacity < 1 or num_classes < 1:
        raise ValueError("capacity and classes must be positive")
    encode = make_text_encoder(docs.sparkSession, tokenizer)
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    chunk_lengths = compute_chunk_lengths(capacity, num_classes, cut_cost)
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch["text"]):
                for doc_id, token_ids in zip(
                    batch["doc_id"][row_slice].to_pylist(),
                    encode(batch["text"][row_slice]).to_pylist(),
                ):
                    yield from _split_into_chunks(
                        doc_id, token_ids + end_bytes, chunk_lengths
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = enumerate(
            fill_sequences(iter_chunks(batches), capacity, num_classes),
            TaskContext.get().partitionId() << 32,
        )
        for batch in batched(sequences, max(1, IDS_PER_BATCH // capacity)):
            yield pa.RecordBatch.from_pylist(
                [
                    _build_sequence_row(sequence_id, *sequence)
                    for sequence_id, sequence in batch
                ],
                schema,
            )

    ship_library(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, SEQUENCE_SCHEMA
    )


def build_chunk_index(sequences: DataFrame) -> DataFrame:
    """Return one row per packed chunk with its document position, sequence position and the CRC-32 of its token ids."""
    token_ids_expr = (
        f"substring(token_ids, p.offset * {ID_BYTES} + 1, p.length * {ID_BYTES})"
    )
    chunk_expr = f"struct(p.doc_id, p.start, p.length, crc32({token_ids_expr}), p.doc_tokens, sequence_id, p.offset, size_class)"
    column_names = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    ]
    return sequences.selectExpr(f"inline(transform(pieces, p -> {chunk_expr}))").toDF(
        *column_names
    )


def compute_chunk_lengths(
    capacity: int, num_classes: int, cut_cost: float
) -> list[int]:
    """Build a lookup table from a document's remaining token count (up to ``capacity``) to its next chunk length.

    The lengths minimise the chunks' total share of sequence padding, plus a ``cut_cost`` penalty per split.
    """
    slot_sizes = np.unique(capacity // np.arange(1, min(num_classes, capacity) + 1))[
        ::-1
    ]
    cost = np.zeros(capacity + 1)
    chunk_lengths = list(range(capacity + 1))
    for length in range(capacity // num_classes + 1, capacity + 1):
        cost[length] = capacity / (capacity // length) - length
        if len(smaller_slots := slot_sizes[slot_sizes < length]):
            split_costs = cost[smaller_slots] + cut_cost + cost[length - smaller_slots]
            if split_costs.min() < cost[length]:
                cost[length], chunk_lengths[length] = split_costs.min(), int(
                    smaller_slots[split_costs.argmin()]
                )
    return chunk_lengths


def fill_sequences(
    chunks: Iterable[Chunk], capacity: int, num_classes: int
) -> Iterator[tuple[int | None, list[Chunk]]]:
    """Yield each sequence's size class and chunks as soon as it is full, then repack and yield the remainder."""
    open_sequences = [[] for _ in range(num_classes + 1)]
    token_counts = [0] * (num_classes + 1)
    for chunk in chunks:
        k = min(capacity // chunk.length, num_classes)
        # k + 1 chunks of class k never fit together, so this flushes the sequence at exactly k chunks.
        if token_counts[k] + chunk.length > capacity:
            yield k, open_sequences[k]
            open_sequences[k], token_counts[k] = [], 0
        open_sequences[k].append(chunk)
        token_counts[k] += chunk.length
    yield from (
        (None, repacked)
        for repacked in _pack_first_fit(
            [chunk for sequence in open_sequences for chunk in sequence], capacity
        )
    )


def _pack_first_fit(chunks: list[Chunk], capacity: int) -> list[list[Chunk]]:
    sequences, free_space = [], []
    for chunk in sorted(chunks, key=lambda chunk: -chunk.length):
        index = next(
            (i for i, free in enumerate(free_space) if chunk.length <= free),
            len(free_space),
        )
        if index == len(free_space):
            sequences.append([])
            free_space.append(capacity)
        sequences[index].append(chunk)
        free_space[index] -= chunk.length
    return sequences


def _split_into_chunks(
    doc_id: int | None, token_ids: bytes, chunk_lengths: list[int]
) -> Iterator[Chunk]:
    start, doc_tokens = 0, len(token_ids) // ID_BYTES
    while start < doc_tokens:
        length = chunk_lengths[min(doc_tokens - start, len(chunk_lengths) - 1)]
        yield Chunk(
            doc_id,
            start,
            length,
            doc_tokens,
            token_ids[start * ID_BYTES : (start + length) * ID_BYTES],
        )
        start += length


def _build_sequence_row(
    sequence_id: int, size_class: int | None, chunks: list[Chunk]
) -> dict:
    chunk_metadata, offset = [], 0
    for chunk in chunks:
        chunk_metadata.append(
            (chunk.doc_id, chunk.start, chunk.length, chunk.doc_tokens, offset)
        )
        offset += chunk.length
    token_ids = b"".join(chunk.token_ids for chunk in chunks)
    return dict(
        sequence_id=sequence_id,
        size_class=size_class,
        n_tokens=offset,
        token_ids=token_ids,
        pieces=chunk_metadata,
    )
