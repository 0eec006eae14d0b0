"""Build small input folders and workbooks. All companies, banks and figures in the tests are fictional."""

import io
import os
import shutil
import time
import zipfile
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from finsheet.sources.inputs import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}

LEDGER_HEADER = "Ngày hạch toán|Số chứng từ|Phát sinh Nợ|Phát sinh Có|Dư Nợ|Dư Có|Ngày chứng từ".split(
    "|"
)
LEDGER_HEADER += ["Diễn giải chung", "TK đối ứng", "Mã đối tượng"]
LIST_HEADERS = {
    "dim_warehouse": ["Mã kho", "Tên kho"],
    "dim_bank": ["Tên viết tắt", "Tên đầy đủ"],
    "dim_account_number": ["Số tài khoản", "Tên ngân hàng"],
    "dim_product": ["Mã", "Tên", "Đơn vị tính chính"],
    "dim_partner_khach_hang": [
        "Mã khách hàng",
        "Tên khách hàng",
        "Địa chỉ",
        "Mã số thuế",
    ],
    "dim_partner_nha_cung_cap": [
        "Mã nhà cung cấp",
        "Tên nhà cung cấp",
        "Địa chỉ",
        "Mã số thuế",
    ],
}


def make_timestamp(day):
    """Return midnight on the given day of 2026, where day 1 is January 1."""
    return datetime(2025, 12, 31) + timedelta(days=day)


def make_sheet_rows(start_row, *rows):
    """Return sheet rows keyed by row number, starting at ``start_row``."""
    return dict(enumerate(rows, start_row))


def make_ledger_sheet(*lines):
    return make_sheet_rows(8, LEDGER_HEADER, *lines)


def make_list_sheet(feed, *entries):
    return make_sheet_rows(3, LIST_HEADERS[feed], *entries)


class InputFolder:
    """Test input folder where each ``add`` atomically publishes a new Parquet file, as an upstream system would.

    Each file's modification time is 30 days earlier than the previous file's, simulating a restore from backup.
    """

    def __init__(self, folder, config_from):
        self.folder = folder
        self.path = str(folder)
        self._files = 0
        for name in SCHEMAS:
            (folder / f"{name}.parquet").mkdir(parents=True)
            if name.startswith("feed_"):
                shutil.copyfile(
                    config_from / f"{name}.parquet",
                    folder / f"{name}.parquet/0.parquet",
                )

    def add(self, table, rows):
        columns = [
            column.split() for column in " ".join(SCHEMAS[table].split()).split(", ")
        ]
        schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
        self._files += 1
        temp_path = self.folder / "draft"
        pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
        os.utime(
            temp_path, (time.time(), max(time.time() - self._files * 30 * 86400, 86400))
        )
        temp_path.rename(self.folder / f"{table}.parquet/{self._files}.parquet")

    def add_batch(
        self,
        batch_id,
        feed,
        *sheets,
        day=None,
        company_id=1,
        status="loaded",
        **named_sheets,
    ):
        """Register a batch and archive its sheets. The creation ``day`` defaults to ``batch_id``."""
        batch = {"batch_id": batch_id, "company_id": company_id, "feed": feed}
        created_at = make_timestamp(day or batch_id)
        file_metadata = {
            "raw_path": f"old/{batch_id}.xlsx",
            "file_md5": "0" * 32,
            "file_date": created_at.date(),
        }
        state = {"status": status, "created_at": created_at, "updated_at": created_at}
        self.add("batch_registry", [batch | file_metadata | state])
        all_sheets = [
            *((f"Sheet{idx}", rows) for idx, rows in enumerate(sheets)),
            *named_sheets.items(),
        ]
        self.add(
            "sheet_rows",
            (
                {
                    **batch,
                    "sheet_idx": sheet_idx,
                    "sheet_name": name,
                    "row_no": row_no,
                    "cells": cells,
                }
                for sheet_idx, (name, rows) in enumerate(all_sheets)
                for row_no, cells in rows.items()
            ),
        )

    def add_file(self, name, content, day, company_id=1):
        file = {
            "file_path": f"landing/c{company_id}/{name}",
            "company_id": company_id,
            "file_bytes": content,
        }
        self.add("landing_files", [{**file, "modified_at": make_timestamp(day)}])


def workbook(*sheets):
    """Return the bytes of an .xlsx file containing the given sheets, with every cell stored as text."""

    def row_to_xml(row_no, cells):
        cells_xml = "".join(
            f'<c t="inlineStr"><is><t>{escape(text or "")}</t></is></c>'
            for text in cells
        )
        return f'<row r="{row_no}">{cells_xml}</row>'

    contents = ["".join(row_to_xml(*row) for row in rows.items()) for rows in sheets]
    return workbook_from_xml(
        {f"Sheet{idx}": content for idx, content in enumerate(contents)}
    )


def workbook_from_xml(sheets, shared_strings="", styles="", settings=""):
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_relationships(*targets):
        items = [
            f'<Relationship Id="r{n}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        ]
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{"".join(items)}</Relationships>'

    # Number the parts in reverse tab order, so a reader must resolve relationships to order the sheets correctly.
    paths = [f"worksheets/sheet{len(sheets) - idx}.xml" for idx in range(len(sheets))]
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n + 1}" r:id="r{n}"/>'
        for n, name in enumerate(sheets)
    )
    workbook_rels = [*(("worksheet", path) for path in paths), ("styles", "styles.xml")]
    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}">{settings}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships(
            *workbook_rels, ("sharedStrings", "/xl/sharedStrings.xml")
        ),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
        "xl/styles.xml": f"<styleSheet {main_xmlns}>{styles or '<cellXfs><xf/></cellXfs>'}</styleSheet>",
    }
    for path, rows in zip(paths, sheets.values()):
        parts[f"xl/{path}"] = (
            f"<worksheet {main_xmlns}><sheetData>{rows}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text)
    return buffer.getvalue()
