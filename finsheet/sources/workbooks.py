"""Decode workbooks into sheet rows in parallel."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from finsheet.session import ship_library
from finsheet.sources import xlsx

ROWS_PER_CHUNK = 10_000
HELD_BYTES = 64 * 2**20

_DECODED_SCHEMA = "sheet_idx int, sheet_name string, row_no int, cells array<string>, read_error string"
_DECODED_ARROW_TYPE = pa.struct(
    [
        ("sheet_idx", pa.int32()),
        ("sheet_name", pa.string()),
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("read_error", pa.string()),
    ]
)


def decode(files_df: DataFrame) -> DataFrame:
    """Decode each row's ``file_bytes`` into sheet rows, passing the other columns through.

    A file that cannot be fully parsed yields a single row with the reason in ``read_error`` and no sheet data.
    A task buffers at most ``HELD_BYTES`` of rows, so a larger workbook is parsed twice: to validate it, then to emit rows.
    """
    passthrough_schema = files_df.drop("file_bytes").schema
    max_buffer_bytes = HELD_BYTES
    passthrough_cols = passthrough_schema.fieldNames()

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, content in enumerate(batch["file_bytes"]):
                for chunk in _read_validated_chunks(content.as_py(), max_buffer_bytes):
                    passthrough_arrays = [
                        pa.repeat(batch[name][row_idx], len(chunk))
                        for name in passthrough_cols
                    ]
                    yield pa.record_batch(
                        passthrough_arrays + chunk.flatten(),
                        passthrough_cols + [field.name for field in chunk.type],
                    )

    ship_library(files_df.sparkSession)
    return files_df.mapInArrow(
        decode_batches,
        StructType([*passthrough_schema, *StructType.fromDDL(_DECODED_SCHEMA)]),
    )


def _read_validated_chunks(
    content: bytes, max_buffer_bytes: int
) -> Iterable[pa.StructArray]:
    buffered_chunks, decoded_bytes = [], 0
    # Corrupt files fail in zipfile, zlib, the XML parser or on a missing part, so no narrower exception covers them all.
    try:
        for chunk in _iter_chunks(content):
            if (decoded_bytes := decoded_bytes + chunk.nbytes) <= max_buffer_bytes:
                buffered_chunks.append(chunk)
    except MemoryError:
        raise
    except Exception as error:
        return [
            pa.array(
                [{"read_error": f"{type(error).__name__}: {error}"}],
                _DECODED_ARROW_TYPE,
            )
        ]
    return (
        buffered_chunks if decoded_bytes <= max_buffer_bytes else _iter_chunks(content)
    )


def _iter_chunks(content: bytes) -> Iterator[pa.StructArray]:
    rows = xlsx.Workbook(content).rows()
    while chunk := [(*row, None) for row in islice(rows, ROWS_PER_CHUNK)]:
        yield pa.array(chunk, _DECODED_ARROW_TYPE)
