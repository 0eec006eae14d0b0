"""Copy an input dataset, injecting dirty values and data skew. All edge-case values are synthetic."""

import random
import unicodedata
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from finsheet.sources.inputs import SCHEMAS

# IDs are spaced far enough apart to span multiple warehouse partitions.
SKEWED_COMPANY_ID = 5000
BATCH_ID_SPREAD = 3001

NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"

EDGE_CASE_BLANKS = [
    None,
    "",
    f"{EM_SPACE}\n",
    f"{NBSP}nan",
    "None\t",
    "NaN",
    "none",
    "--",
    ZERO_WIDTH,
]
EDGE_CASE_NUMBERS = [
    *[
        "0",
        "-0",
        "+7",
        "5.",
        ".5",
        ".",
        "1e3",
        "1E+2",
        "1e",
        "2.5e-1",
        "6.0",
        "60e-1",
        "6.000000000000000000000001",
    ],
    *[
        "0.005",
        "-0.005",
        "2.675",
        "1e999",
        "1e-999",
        "1E-20260101",
        "0e99",
        "9999999999999999.995",
        "2147483648",
    ],
    *[
        "1d",
        "1f",
        "0x10",
        "Infinity",
        "1_000",
        "1 000",
        "1,5",
        "１２",
        "٣",
        f"{NBSP}12\n",
        "007",
        "110.0",
        "1.0.0",
    ],
]
EDGE_CASE_DATES = [
    *[
        "1/2/2026",
        "29/02/2026",
        "2026-02-30",
        "2026-3-05",
        "2026-03-05T00:00:00",
        "2026-03-08 02:30:00",
        "2026",
    ],
    *[
        "2026-03-05 24:00:00",
        "05/03/2026 10:00:00",
        "05/03/26",
        "0/1/2026",
        "01/01/0000",
        f"{EM_SPACE}9/4/2026\n",
    ],
    *["15/04/1926", "15/04/2206", "10/10/1582"],
]
EDGE_CASE_TEXTS = [
    *[
        "Tài khoản: 1121x - Tiền",
        " TÀI KHOẢN:\t1_a",
        "Tài khoản 1111",
        "Tổng cộng",
        " TỔNG ",
        "Total",
        "A",
        "b",
        "AB",
    ],
    *["Tại ngày 30 tháng 2 năm 2026", "tại ngày 3  tháng 4 năm 2026"],
    *["Kỳ kế toán tháng 13 năm 2026", "tháng 2 năm 2026"],
    *[
        "Từ ngày 1/1/2026 đến ngày 31/4/2026",
        "HMTD ngan han",
        "hmtd DÀI HẠN",
        " ngân hàng",
        "Mã",
        "T3",
        "C - Khác",
    ],
    *[
        "IV. Khác",
        "VIII. Khác",
        "- Khác",
        "KẾT QUẢ HOẠT ĐỘNG KINH DOANH",
        "ß😀'\\${x}",
        "x" * 600,
    ],
]
EDGE_CASE_CELLS = (
    EDGE_CASE_BLANKS + EDGE_CASE_NUMBERS + EDGE_CASE_DATES + EDGE_CASE_TEXTS
)


def fuzz_dataset(source, target, seed=7):
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        rows = [_fuzz_row(name, row, rng) for row in table.to_pylist()]
        rows = [row for row in rows if name != "sheet_rows" or rng.random() > 0.01]
        rng.shuffle(rows)
        (target / f"{name}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                pa.Table.from_pylist(rows[part::2], table.schema),
                target / f"{name}.parquet/{part}.parquet",
            )
    return target


def _fuzz_row(table_name, row, rng):
    if row.get("company_id", 1) % 3 == 0:
        row["company_id"] = SKEWED_COMPANY_ID
    if "batch_id" in row:
        row["batch_id"] *= BATCH_ID_SPREAD
    if table_name == "sheet_rows" and rng.random() < 0.15:
        row["cells"] = [_fuzz_cell(text, rng) for text in row["cells"]]
    if table_name == "batch_registry" and rng.random() < 0.3:
        row["created_at"] = row["created_at"].replace(day=1, hour=0, minute=0, second=0)
    if table_name == "load_log" and rng.random() < 0.3:
        row["finished_at"] = row["finished_at"].replace(
            minute=rng.choice([0, 30]), second=0
        )
    if table_name == "export_requests" and rng.random() < 0.1:
        row["from_text"] = rng.choice(EDGE_CASE_DATES)
    if table_name == "stored_ledger" and rng.random() < 0.02:
        overrides = {
            "partner_code": " ",
            "reciprocal_account": NBSP,
            "description": None,
            "posting_date": date(2019, 5, 1),
        }
        overrides["credit_amount"] = Decimal(rng.randrange(10**17, 10**18)) / 100
        row.update(rng.sample(sorted(overrides.items()), 2))
    return row


def _fuzz_cell(text, rng):
    if rng.random() > 0.2:
        return text
    if text and rng.random() < 0.3:
        return rng.choice(
            [
                text.upper(),
                text.lower(),
                f"{NBSP}{text}\t",
                unicodedata.normalize("NFD", text),
            ]
        )
    return rng.choice(EDGE_CASE_CELLS)
