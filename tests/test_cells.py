from datetime import date, datetime
from decimal import Decimal

import pytest

from finsheet.config import to_spark_type
from finsheet.functions import titles
from finsheet.functions.cells import read_as, null_if_blank
from finsheet.functions.headers import flatten_two_row_header
from finsheet.functions.sql import literal
from finsheet.functions.text import normalize_code
from tests.brute_force import cells
from tests.roughen import EDGE_CASE_CELLS


def evaluate(spark, expression, values, schema="text string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema)
        .coalesce(1)
        .selectExpr(expression)
        .collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "dtype", ["date", "integer", "bigint", "float", "numeric(18,2)", "numeric(5,4)"]
)
def test_edge_case_casts_match_python_reference(spark, dtype, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        values = evaluate(spark, read_as("text", to_spark_type(dtype)), EDGE_CASE_CELLS)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert dict(zip(EDGE_CASE_CELLS, values)) == {
        text: cells.cast_text(text, dtype) for text in EDGE_CASE_CELLS
    }


@pytest.mark.parametrize(
    ("column_type", "cases"),
    [
        (
            "decimal(18,2)",
            {
                "1.235": Decimal("1.24"),
                "-1.235": Decimal("-1.24"),
                "1.250.000": None,
                "(500)": None,
            },
        ),
        ("int", {"6.0": 6, "1.5E+2": 150, "6.5": None, "2147483648": None}),
        (
            "date",
            {
                "01/11/2024": date(2024, 11, 1),
                "2025-04-11 09:00:00": date(2025, 4, 11),
                "31/04/2026": None,
            },
        ),
        (
            "timestamp_ntz",
            {
                "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
                "8/3/2026": datetime(2026, 3, 8),
            },
        ),
        (
            "boolean",
            {"True": True, "1": True, "false": False, "TRUE": None, " true": None},
        ),
        ("float", {"0.5": 0.5, "1e39": None}),
    ],
)
def test_casts_text_to_column_type(spark, column_type, cases):
    assert evaluate(spark, read_as("text", column_type), cases) == list(cases.values())


def test_blank_and_code_normalization_match_reference(spark):
    texts = [
        *EDGE_CASE_CELLS,
        *(f"{space}-{space}" for space in cells.SPACES),
        " N/A",
        "n/a",
        " kh01\n",
    ]
    assert evaluate(spark, null_if_blank("text"), texts) == [
        cells.cell([text], 0) for text in texts
    ]
    assert evaluate(spark, normalize_code("text"), texts) == [
        cells.norm(text) for text in texts
    ]


def test_literal_escapes_sql_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${spark.master}",
        "two\nlines",
        "100%_",
        "Hệ số",
        "'); --",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_flattens_two_row_header(spark):
    rows = [
        ([None, "Mã", " Cuối kỳ ", "-"], ["x", None, "Số lượng", "Giá trị", "Thêm"]),
        (["A"], None),
        (None, ["a"]),
    ]
    assert evaluate(
        spark,
        flatten_two_row_header("top", "low"),
        rows,
        "top array<string>, low array<string>",
    ) == [
        [None, "Mã", "Cuối kỳ_Số lượng", "Cuối kỳ_Giá trị", "Cuối kỳ_Thêm"],
        ["A"],
        None,
    ]


@pytest.mark.parametrize(
    ("rule", "row_no", "texts", "verdict"),
    [
        (
            titles.balance_sheet_date,
            15,
            [None, "TẠI NGÀY 5  tháng 6 năm 2026"],
            (date(2026, 6, 5),),
        ),
        (titles.balance_sheet_date, 16, ["Tại ngày 5 tháng 6 năm 2026"], None),
        (
            titles.balance_sheet_date,
            1,
            ["Tại ngày 31 tháng 6 năm 2026", "Tại ngày 5 tháng 6 năm 2026"],
            (None,),
        ),
        (
            titles.income_statement_date,
            1,
            ["Kỳ kế toán tháng 2 năm 2028"],
            (date(2028, 2, 29),),
        ),
        (
            titles.income_statement_date,
            1,
            ["Kỳ kế toán tháng 6 năm 2026 đến ngày 15/6/2026"],
            (date(2026, 6, 15),),
        ),
        (
            titles.income_statement_date,
            1,
            ["Tháng 6 năm 2026", "đến ngày 15/6/2026"],
            None,
        ),
        (
            titles.stock_snapshot_date,
            10,
            ["đến ngày 31/6/2026, tháng 5 năm 2026"],
            (date(2026, 5, 31),),
        ),
        (titles.stock_snapshot_date, 11, ["Tháng 5 năm 2026"], None),
    ],
)
def test_parses_dates_from_titles(spark, rule, row_no, texts, verdict):
    assert evaluate(
        spark, rule(), [(row_no, texts)], "row_no int, cells array<string>"
    ) == [verdict]
