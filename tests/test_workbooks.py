import pytest

from finsheet import LandingFolder, Warehouse
from finsheet.jobs.refresh import decode_workbooks
from finsheet.sources.xlsx import Workbook
from tests.builders import make_sheet_rows, workbook, workbook_from_xml
from tests.compare import assert_same_rows

STYLES_XML = """
    <numFmts>
      <numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
      <numFmt numFmtId="165" formatCode="[Red]#,##0 &quot;days&quot;"/>
    </numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""
SHARED_STRINGS_XML = "<si><t> N/A </t></si><si><r><t>Tổng </t></r><r><t>cộng</t></r><rPh><t>hint</t></rPh></si>"


def read_single_row(cells_xml, **parts):
    content = workbook_from_xml(
        {"S": f"<row>{cells_xml}</row>"}, SHARED_STRINGS_XML, STYLES_XML, **parts
    )
    return [cells for *_, cells in Workbook(content).rows()]


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', " N/A "),
        ('<c t="s"><v>1</v></c>', "Tổng cộng"),
        (
            '<c t="inlineStr"><is><t>a_x000D_b _x005F_x000D_</t></is></c>',
            "a\rb _x000D_",
        ),
        ('<c s="1"><v>46023</v></c>', "2026-01-01 00:00:00"),
        ('<c s="2"><v>46023.354166666664</v></c>', "2026-01-01 08:30:00"),
        ('<c s="1"><v>59</v></c>', "1900-02-28 00:00:00"),
        ('<c s="1"><v>99999999</v></c>', "99999999"),
        ('<c t="d"><v>2026-01-01T08:30:00Z</v></c>', "2026-01-01 08:30:00"),
        ('<c s="3"><v>1250000.50</v></c>', "1250000.50"),
        ('<c t="b"><v>0</v></c>', "False"),
        ("<c><f>1-1</f><v>0</v></c>", "0"),
        ('<c t="str"><f>A2</f><v>text</v></c>', "text"),
        ('<c t="e"><v>#REF!</v></c>', None),
        ('<c t="inlineStr"><is><t/></is></c>', None),
        ('<c s="1"/>', None),
    ],
)
def test_cell_text(cell, text):
    assert read_single_row(cell) == ([[text]] if text else [])


def test_supports_1904_date_system():
    assert read_single_row(
        '<c s="1"><v>1</v></c>', settings='<workbookPr date1904="1"/>'
    ) == [["1904-01-02 00:00:00"]]


def test_row_spans_column_a_to_last_non_empty_cell():
    assert read_single_row(
        '<c r="B1"><v>1</v></c><c r="AA1"><v>2</v></c><c r="AC1"/>'
    ) == [[None, "1", *[None] * 24, "2"]]


def test_decodes_nested_folders_and_reports_unreadable_files(
    spark, inputs, tmp_path, warehouse_dir, monkeypatch
):
    monkeypatch.setattr("finsheet.sources.workbooks.HELD_BYTES", 1000)
    long_sheet = make_sheet_rows(2, *([str(n)] for n in range(25_000)))
    # The corrupt files are synthetic test data.
    files = {
        "c7/a/b/good.xlsx": workbook(make_sheet_rows(3, [None, "x"]), long_sheet),
        "c7/_2026/_x.xlsx": workbook(make_sheet_rows(9, ["y"])),
        ".listing": b"",
        "c8/empty.xlsx": b"",
        "c7/~$good.xlsx": workbook(make_sheet_rows(1, ["lock"])),
        "c8/cut.xlsx": workbook(make_sheet_rows(1, ["x"]))[:200],
        "c8/late_damage.xlsx": workbook_from_xml(
            {"A": "<row><c><v>1</v></c></row>", "B": "<row><c>"}
        ),
    }
    for name, content in files.items():
        (tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / name).write_bytes(content)
    landing = LandingFolder(str(tmp_path / "landing"))
    rows = decode_workbooks(
        spark, inputs.path, warehouse_dir=warehouse_dir, landing=landing
    )
    expected = [
        (7, 0, 3, [None, "x"]),
        (7, 0, 9, ["y"]),
        *((7, 1, *row) for row in long_sheet.items()),
    ]
    assert_same_rows(
        rows.select("company_id", "sheet_idx", "row_no", "cells"), expected
    )
    unreadable = Warehouse(spark, warehouse_dir).read("unreadable_files")
    read_errors = unreadable.selectExpr(
        "substring_index(file_path, '/', -1)", "substring_index(read_error, ':', 1)"
    )
    expected = [
        ("cut.xlsx", "BadZipFile"),
        ("empty.xlsx", "BadZipFile"),
        ("late_damage.xlsx", "ParseError"),
    ]
    assert_same_rows(read_errors, expected)
