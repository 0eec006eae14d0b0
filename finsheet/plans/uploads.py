"""The warehouse's internal archive: the raw bytes of uploaded workbooks and their decoded sheet rows.

Both are stored as tables partitioned by feed and upload month, because one object per workbook would create
billions of small files. A batch's ``raw_path`` is the lookup key for its workbook bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from finsheet.operators.sheets import ORIGIN_COLUMNS
from finsheet.session import union_all
from finsheet.sources.partitions import FEED_AND_UPLOAD_MONTH
from finsheet.sources.warehouse import Snapshot, Transaction
from finsheet.sources.workbooks import decode

ARCHIVED_FILES = "archived_files"
ARCHIVED_ROWS = "archived_rows"

# Offset for warehouse-generated batch and log IDs, high enough to avoid collisions with input IDs.
INTERNAL_ID_BASE = 9 * 10**18

# High-water marks: the last batch ID assigned by this warehouse, and the last one whose workbook was decoded.
LAST_BATCH_ID = "batch_id:last"
LAST_DECODED_BATCH_ID = "batch_id:decoded"

# Keep row groups small: a single task reads each one in full, and workbooks decompress to many times their size.
FILE_ROW_GROUP_BYTES = 4 * 2**20


def archive_files(tx: Transaction, files: DataFrame) -> None:
    options = {
        "parquet.block.size": FILE_ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    tx.save(
        ARCHIVED_FILES,
        files,
        FEED_AND_UPLOAD_MONTH,
        sort_by=["batch_id"],
        options=options,
    )


def decode_uploads(tx: Transaction) -> None:
    """Decode the workbooks archived since the last run and save their sheet rows."""
    if _has_undecoded(tx):
        tx.save(
            ARCHIVED_ROWS,
            _decode_pending_files(tx),
            FEED_AND_UPLOAD_MONTH,
            sort_by=["batch_id", "sheet_idx", "row_no"],
        )
        tx.marks[LAST_DECODED_BATCH_ID] = tx.marks[LAST_BATCH_ID]


def uploaded_sheet_rows(state: Snapshot) -> DataFrame:
    """Return the sheet rows of all uploads, decoding any pending workbooks on the fly."""
    archived_dfs = [state.read(ARCHIVED_ROWS)] if ARCHIVED_ROWS in state else []
    return filter_readable_rows(
        union_all(
            archived_dfs
            + ([_decode_pending_files(state)] if _has_undecoded(state) else [])
        )
    )


def filter_readable_rows(decoded_rows: DataFrame) -> DataFrame:
    return decoded_rows.filter("read_error IS NULL").select(*ORIGIN_COLUMNS, "cells")


def with_read_errors(batches: DataFrame, decoded_rows: DataFrame) -> DataFrame:
    return batches.join(
        decoded_rows.filter("read_error IS NOT NULL").select("batch_id", "read_error"),
        "batch_id",
        "left",
    )


def _has_undecoded(state: Snapshot) -> bool:
    return state.marks.get(LAST_DECODED_BATCH_ID) != state.marks.get(LAST_BATCH_ID)


def _decode_pending_files(state: Snapshot) -> DataFrame:
    files = state.read(ARCHIVED_FILES)
    if LAST_DECODED_BATCH_ID in state.marks:
        files = files.filter(f"batch_id > {state.marks[LAST_DECODED_BATCH_ID]}")
    return decode(
        files.select("batch_id", "company_id", "feed", "created_at", "file_bytes")
    )
