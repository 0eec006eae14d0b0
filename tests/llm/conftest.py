import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    get_executed_plan,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(
        spark.createDataFrame(make_edge_case_rows(), DOCS_SCHEMA)
    ).coalesce(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS_SCHEMA)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans
