import os
from pathlib import Path

import pytest

from finsheet.session import session_builder
from finsheet.sources.warehouse import Transaction
from tests.brute_force.source import Source
from tests.builders import InputFolder
from tests.roughen import fuzz_dataset

# Thousands of small jobs generate a lot of code, and Hadoop spawns a chmod process for every local file they write.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=VFORK"


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="compare results on this folder under TEST_DATA_DIR, as it is"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = (
        session_builder("finsheet-tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def source(request, data_dir, tmp_path_factory):
    """Return the dataset for comparing full jobs with the brute-force reference. Defaults to a fuzzed sf0.01."""
    if name := request.config.getoption("--tables", None):
        return Source(data_dir / name)
    return Source(fuzz_dataset(data_dir / "sf0.01", tmp_path_factory.mktemp("rough")))


@pytest.fixture
def inputs(data_dir, tmp_path):
    """Create an input folder with the default configuration and no data, for a test to populate."""
    return InputFolder(tmp_path / "input", config_from=data_dir / "sf0.001")


@pytest.fixture
def warehouse_dir(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch):
    """Force cluster-scale query plans on small data: many partitions and no automatic broadcast joins."""
    monkeypatch.setattr("finsheet.session.TINY_BYTES", -1)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def stopped(monkeypatch):
    """Return a runner that interrupts a job just before or after a commit. The first ``commits`` commits succeed."""

    def run(job, commits=0, after_commit=False):
        remaining_commits = iter(range(commits))
        original_commit = Transaction.commit

        def commit_or_interrupt(transaction):
            should_interrupt = next(remaining_commits, None) is None
            if after_commit or not should_interrupt:
                original_commit(transaction)
            if should_interrupt:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Transaction, "commit", commit_or_interrupt)
            job()

    return run
