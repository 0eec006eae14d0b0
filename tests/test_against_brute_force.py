"""Compare end-to-end jobs and reports with Python and DuckDB reference implementations on dirty, skewed input."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark import inheritable_thread_target

from finsheet import Workspace
from finsheet.catalog import get_entry_points
from finsheet.functions.sql import aliased_columns
from finsheet.plans.tables import target_tables
from tests.brute_force import checks, jobs, landing, reports
from tests.brute_force.source import group_by
from tests.compare import assert_same_rows

ENTRY_POINTS = get_entry_points()
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (checks, jobs, landing, reports)
    for name in ENTRY_POINTS
    if hasattr(module, name)
}
TABLE_LOADS = [name for name in ENTRY_POINTS if name.startswith(("dim_", "fact_"))]
APPROXIMATE_ENTRY_POINTS = [
    "approx_active_partners",
    "approx_column_profile",
    "approx_payment_quantiles",
    "counter_account_model",
]
MAX_CONCURRENT_RUNS = 5
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


def run(name, spark, source, **options):
    """Run an entry point, assert that its output has the expected columns and types, and return it."""
    result_df = ENTRY_POINTS[name](spark, source.folder, **options)
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_COLUMNS[name]
    return result_df


@pytest.fixture(scope="module")
def first_runs(request, spark, source):
    """Run the selected tests' entry points concurrently in separate warehouses, as one run leaves most cores idle."""

    @inheritable_thread_target(spark)
    def run_and_materialize(name):
        result_df = run(name, spark, source)
        result_df.collect()
        return result_df

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "first_run" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_RUNS)
    yield {
        name: pool.submit(run_and_materialize, name) for name in dict.fromkeys(names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def first_run(first_runs, name):
    """Return a callable that waits for the test's entry point and returns its result or re-raises its exception."""
    return first_runs[name].result


@pytest.fixture(scope="module")
def rebuilt(spark, source, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("rebuilt"))
    assert_same_rows(
        run("rebuild_warehouse", spark, source, warehouse_dir=path),
        jobs.rebuild_warehouse(source),
    )
    return path


@pytest.fixture
def copy_of_rebuilt(rebuilt, warehouse_dir):
    return shutil.copytree(rebuilt, warehouse_dir)


@pytest.mark.parametrize("name", APPROXIMATE_ENTRY_POINTS)
def test_approximate_results_have_expected_schema(first_run, name):
    first_run()


@pytest.mark.parametrize("name", TABLE_LOADS)
def test_loaded_table_matches_reference(first_run, source, name):
    company_groups = group_by(
        source.table(name.removesuffix("_load")), "company_id"
    ).values()
    expected = [
        {**row, "row_key": row_key}
        for rows in company_groups
        for row_key, row in enumerate(rows, 1)
    ]
    assert_same_rows(first_run(), expected)


@pytest.mark.parametrize(
    "name", ["sales_by_category", "bank_cash_position", "bank_exposure"]
)
def test_report_on_loaded_tables_matches_reference(spark, source, rebuilt, name):
    assert_same_rows(
        run(name, spark, source, warehouse_dir=rebuilt),
        REFERENCE_IMPLEMENTATIONS[name](source),
    )


@pytest.mark.parametrize("name", ["key_restart_load"])
def test_job_on_loaded_tables_matches_reference(spark, source, copy_of_rebuilt, name):
    assert_same_rows(
        run(name, spark, source, warehouse_dir=copy_of_rebuilt),
        REFERENCE_IMPLEMENTATIONS[name](source),
    )


def test_rebuilt_tables_have_declared_schema_unique_keys_and_lineage(
    spark, source, rebuilt
):
    work = Workspace(spark, source.folder, rebuilt)
    check_columns = aliased_columns(
        keys="count(DISTINCT company_id, row_key) = count(*)",
        lineage="count(source_file, batch_id, loaded_at) = count(*) AND min(loaded_at) = max(loaded_at)",
    )
    for name, table in target_tables(work.config).items():
        stored_df = work.warehouse.read(name)
        assert stored_df.schema == table.schema()
        assert all(stored_df.agg(*check_columns).first()), name
