"""Test incremental loads into populated tables: partition rewrites, deletes, surrogate keys and retries."""

from dataclasses import replace
from datetime import date

import pytest

from finsheet import Config, ConfigError, Feed, Field, Sheet, Workspace
from finsheet.jobs.retry import retry_failed_batches
from finsheet.plans.results import earlier_results
from tests.builders import make_sheet_rows, make_list_sheet
from tests.compare import assert_same_rows

FIELDS = (Field("Day", "posting_date", "date"), Field("Note", "note", "text"))
NOTES_FEED = Feed(
    "notes", "notes.xlsx", "notes", (Sheet("index_0", 1),), FIELDS, load_mode="range"
)


def notes(*rows, header="Note"):
    return make_sheet_rows(1, ["Day", header], *rows)


@pytest.fixture
def workspace(spark, inputs, warehouse_dir):
    return lambda **overrides: Workspace(
        spark, inputs.path, warehouse_dir, Config((replace(NOTES_FEED, **overrides),))
    )


def get_changed_partitions(before, after):
    before, after = before.partitions("notes"), after.partitions("notes")
    return {partition for partition in before if before[partition] != after[partition]}


def test_period_loads_and_reads_prune_month_partitions(workspace, inputs):
    for company_id in range(1, 9):
        full_year_sheet = notes(*([f"9/{month}/2026", "old"] for month in range(1, 13)))
        inputs.add_batch(company_id, "notes", full_year_sheet, company_id=company_id)
    work = workspace()
    before = work.load()
    inputs.add_batch(20, "notes", notes(["9/1/2026", "new"]))
    inputs.add_batch(21, "notes", notes(["9/12/2026", "new"]))
    after = work.load()
    assert sorted(
        partition[-7:] for partition in get_changed_partitions(before, after)
    ) == ["2026-01", "2026-12"]
    assert_same_rows(
        after.read("notes").groupBy("note").count(), [("old", 94), ("new", 2)]
    )

    star_schema = replace(work.star(), companies=[1])
    december_df = star_schema.table("notes", (date(2026, 12, 1), date(2026, 12, 31)))
    assert len(december_df.inputFiles()) == 1
    assert_same_rows(december_df.select("company_id", "note"), [(1, "new")])
    previous_results_df = earlier_results(
        after, work.control("batch_registry").filter("batch_id = 20"), [NOTES_FEED]
    )
    assert (
        len(previous_results_df.inputFiles())
        == 2
        < len(after.read("load_results").inputFiles())
    )


def test_replace_preserves_other_partitions_and_respects_surrogate_key_mode(
    workspace, inputs
):
    def load_and_get_keys(batch_id, **overrides):
        inputs.add_batch(batch_id, "notes", notes([None, "a"], [None, "b"]))
        snapshot = workspace(load_mode="replace", **overrides).load()
        return snapshot, [
            row.row_key
            for row in snapshot.read("notes")
            .filter("company_id = 1")
            .orderBy("note")
            .collect()
        ]

    for company_id in range(2, 12):
        inputs.add_batch(company_id, "notes", notes([None, "a"]), company_id=company_id)
    before, first_keys = load_and_get_keys(20)
    after, continued_keys = load_and_get_keys(21)
    assert (
        len(get_changed_partitions(before, after))
        == 1
        < len(after.partitions("notes")) / 2
    )
    assert (
        first_keys,
        continued_keys,
        load_and_get_keys(22, surrogate_key="restart")[1],
    ) == ([1, 2], [3, 4], [1, 2])


def test_conditional_delete_keeps_rows_with_null_predicate_in_any_arrival_order(
    workspace, inputs
):
    work = workspace(
        load_mode="condition",
        delete_condition="note != 'keep' AND posting_date <= '{max_date}'",
    )
    initial_rows = [
        ["1/1/2026", "goes"],
        ["1/2/2026", "keep"],
        ["1/3/2026", None],
        [None, "undated"],
        ["1/9/2026", "later"],
    ]
    inputs.add_batch(1, "notes", notes(*initial_rows))
    before = work.load()
    inputs.add_batch(3, "notes", notes(["1/5/2026", "newest"]))
    inputs.add_batch(4, "notes", notes([None, "refused"]))
    assert [
        partition[-7:]
        for partition in before.partitions("notes").keys()
        - work.load().partitions("notes")
    ] == ["2026-01"]
    inputs.add_batch(2, "notes", notes(["1/4/2026", "goes"], ["1/6/2026", "late"]))

    with pytest.raises(ConfigError, match="delete condition"):
        workspace(load_mode="condition", delete_condition="no_such_column = 1").load()
    snapshot = work.load()
    expected_notes = ["keep", None, "undated", "later", "newest", "late"]
    assert_same_rows(snapshot.read("notes").select("note"), zip(expected_notes))
    counts_df = (
        snapshot.read("condition_load_counts")
        .groupBy("batch_id")
        .sum("rows_deleted", "rows_inserted")
    )
    assert_same_rows(counts_df, [(1, 0, 5), (2, 0, 2), (3, 2, 1)])


def test_retry_with_corrected_mapping_loads_failed_batch_once(
    spark, workspace, inputs, warehouse_dir
):
    inputs.add_batch(
        1, "notes", notes(["1/1/2026", "retried"], [None, "undated"], header="Remark")
    )
    inputs.add_batch(2, "notes", notes(["1/1/2026", "replaced"], ["2/1/2026", "stays"]))
    work = workspace()
    work.load()
    corrected_config = workspace(
        fields=(FIELDS[0], replace(FIELDS[1], other_headers=["Remark"]))
    ).config

    def retry(**options):
        report_df = retry_failed_batches(
            spark,
            inputs.path,
            warehouse_dir=warehouse_dir,
            config=corrected_config,
            **options,
        )
        return report_df.select("batch_id", "outcome", "table_rows")

    assert_same_rows(retry(), [(1, "success", 3)])
    assert_same_rows(retry(), [])
    assert_same_rows(
        work.warehouse.read("notes").select("note"),
        zip(["retried", "undated", "stays"]),
    )
    assert_same_rows(retry(batch_ids=[2]), [(2, "success", 3)])
    assert_same_rows(
        work.warehouse.read("notes").select("note"),
        zip(["replaced", "undated", "stays"]),
    )
    assert_same_rows(
        work.control("load_log").select("batch_id", "status"),
        [(1, "success"), (2, "success")],
    )


def test_every_link_warning_is_stored(spark, inputs, warehouse_dir):
    feed = "dim_account_number"
    for company_id in range(1, 26):
        inputs.add_batch(
            company_id,
            feed,
            make_list_sheet(feed, ["001", "Some bank"]),
            company_id=company_id,
        )
    warnings_df = (
        Workspace(spark, inputs.path, warehouse_dir).load([feed]).read("link_warnings")
    )
    assert_same_rows(
        warnings_df.select("company_id", "row_count"),
        [(company_id, 1) for company_id in range(1, 26)],
    )
