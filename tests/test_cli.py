import pytest

from finsheet.cli import main
from tests.builders import make_sheet_rows, workbook

CONFIG_YAML = """
feeds:
  - name: fees
    file_pattern: fees*.xlsx
    target_table: fact_fee
    load_mode: month
    date_column: paid_on
    sheets: [{label: index_0, header_row: 2}]
    fields:
      - {source_header: Ngày, target_column: paid_on, dtype: date}
      - {source_header: Phí, target_column: fee, dtype: "numeric(10,2)", nullable: false}
  - name: days
    file_pattern: days.xlsx
    target_table: dim_day
    sheets: [{label: index_0, header_row: 2}]
    fields: [{source_header: Ngày, target_column: day, dtype: date}]
"""


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner for a fresh installation with a YAML config, one workbook and no input tables."""
    (tmp_path / "feeds.yaml").write_text(CONFIG_YAML, encoding="utf-8")
    (tmp_path / "Fees May.xlsx").write_bytes(
        workbook(make_sheet_rows(2, ["Phí", "Ngày"], ["1.005", "2/5/2026"]))
    )
    path_options = {
        "source": "",
        "warehouse": "warehouse",
        "config": "feeds.yaml",
        "landing": "Fees May.xlsx",
    }

    def run_cli(*args):
        main(
            [
                *args,
                "--company=4",
                *(f"--{name}={tmp_path / path}" for name, path in path_options.items()),
            ],
            spark,
        )
        return capsys.readouterr().out

    return run_cli


def test_as_feed_option_overrides_file_pattern(run):
    output = run("validate_landing_files", "--as-feed", "days").replace(" ", "")
    assert "|days|index_0|4|ok|" in output and "|fees|" not in output


def test_unknown_feed_exits_with_usage_error(run):
    with pytest.raises(SystemExit, match="2"):
        run("scheduled_refresh", "--feeds", "taxes")


def test_rejected_batch_exits_with_nonzero_status(run, tmp_path):
    (tmp_path / "Fees May.xlsx").write_bytes(
        workbook(make_sheet_rows(2, ["Phí (mới)", "Ngày"], ["7", "2/5/2026"]))
    )
    with pytest.raises(SystemExit, match="1"):
        run("scheduled_refresh")
    assert "|success|1|1|" in run("retry_failed_batches").replace(" ", "")
    assert "7.00" in run(
        "show_table",
        "--table",
        "fact_fee",
        "--last-day",
        "2026-05-02",
        "--companies",
        "4",
    )
    assert "7.00" not in run(
        "show_table", "--table", "fact_fee", "--first-day", "2026-05-03"
    )
