from dataclasses import replace

import pytest

from finsheet import Config, ConfigError, Feed, Field, Sheet, Workspace, transform
from finsheet.jobs.housekeeping import (
    create_tables,
    setup_warehouse_tables,
    generate_table_ddl,
)
from finsheet.plans.tables import group_in_dependency_order, target_tables
from tests.builders import make_sheet_rows
from tests.compare import assert_same_rows

CODE_FIELD = Field("Code", "code", "VarChar( 5 )")
DEPOTS_FEED = Feed(
    "depots", "depots*.xlsx", "depots", (Sheet("index_0", 1),), (CODE_FIELD,)
)


@pytest.mark.parametrize(
    "change",
    [
        {"load_mode": "merge"},
        {"load_mode": "upsert"},
        {"load_mode": "upsert", "upsert_key": ("other",)},
        {"load_mode": "range"},
        {"load_mode": "day", "date_column": "code"},
        {"header_depth": 3},
        {"target_table": "../outside"},
        {"transform": "unheard_of"},
        {"sheets": ()},
        {"fields": (CODE_FIELD, CODE_FIELD)},
        {"fields": (Field("Batch", "batch_id", "text"),)},
    ],
    ids=str,
)
def test_rejects_invalid_feed_config(change):
    with pytest.raises(ConfigError):
        target_tables(Config((replace(DEPOTS_FEED, **change),)))


@pytest.mark.parametrize(
    "dtype", ["money", "numeric(40,2)", "numeric(2,5)", "varchar(x)"]
)
def test_rejects_unknown_dtypes(dtype):
    with pytest.raises(ConfigError, match="unknown dtype"):
        Field("Amount", "amount", dtype)


def test_rejects_circular_transform_dependencies():
    transform("reads_own_table", looks_up=("depots",))(lambda df, context: df)
    tables = target_tables(Config((replace(DEPOTS_FEED, transform="reads_own_table"),)))
    with pytest.raises(ConfigError, match="circle"):
        list(group_in_dependency_order(tables.values()))


def test_selects_feeds_by_name_or_report_group(spark, inputs):
    config = Workspace(spark, inputs.path).config
    selected_feeds = config.choose(["fact_loan", "goods"])
    assert [feed.name for feed in selected_feeds] == [
        "dim_warehouse",
        "dim_product",
        "fact_loan",
    ]
    assert len(config.choose()) == 22
    with pytest.raises(ConfigError, match="fact_loans"):
        config.choose(["fact_loans"])


def test_blank_tokens_are_configurable(spark, inputs):
    inputs.add_batch(
        1, "depots", make_sheet_rows(1, ["Code"], [" không có "], ["N/A"], [" "])
    )
    archive = Workspace(
        spark, inputs.path, config=Config((DEPOTS_FEED,), blank_tokens=("", "không có"))
    ).archive()
    assert_same_rows(archive.table("depots").select("code"), [("N/A",)])


def test_setup_creates_all_tables_empty(spark, inputs, warehouse_dir):
    work = Workspace(spark, inputs.path, warehouse_dir)
    assert (
        "  bank_code STRING," in generate_table_ddl(work.config)["dim_account_number"]
    )
    assert work.warehouse.snapshot().tables() == []
    setup_warehouse_tables(spark, inputs.path, warehouse_dir=warehouse_dir)
    assert len(work.warehouse.snapshot().tables()) == 20
    ledger_df = work.warehouse.read("fact_cashflow")
    assert {
        "row_key",
        "posting_date",
        "account_no",
        "source_file",
        "loaded_at",
        "batch_id",
    } <= set(ledger_df.columns)
    assert ledger_df.isEmpty()


def test_schema_evolution_adds_column_and_preserves_rows(spark, inputs, warehouse_dir):
    work = Workspace(spark, inputs.path, warehouse_dir, Config((DEPOTS_FEED,)))
    inputs.add_batch(1, "depots", make_sheet_rows(1, ["Code"], ["A"]))
    work.load()
    work = work.with_feed(
        replace(
            DEPOTS_FEED,
            fields=(CODE_FIELD, Field("Open", "is_open", "boolean", optional=True)),
        )
    )
    create_tables(work)
    assert_same_rows(
        work.warehouse.read("depots").select("code", "is_open"), [("A", None)]
    )
    inputs.add_batch(
        2,
        "depots",
        make_sheet_rows(1, ["Open", "Code"], ["1", "B"], ["1", None]),
        company_id=2,
    )
    assert_same_rows(
        work.load().read("depots").select("code", "is_open"), [("A", None), ("B", True)]
    )
