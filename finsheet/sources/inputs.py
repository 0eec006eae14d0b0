"""The input folder: ``<name>.parquet`` tables (files or folders) with declared schemas. It is never written."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession

from finsheet.config import Config, ConfigError, Feed, Field, Sheet
from finsheet.session import union_all
from finsheet.sources.files import Folder

SCHEMAS = {
    "sheet_rows": """batch_id bigint, company_id bigint, feed string, sheet_idx int, sheet_name string,
        row_no int, cells array<string>""",
    "batch_registry": """batch_id bigint, company_id bigint, feed string, raw_path string, file_md5 string,
        file_date date, status string, created_at timestamp_ntz, updated_at timestamp_ntz""",
    "batch_sheets": "batch_id bigint, sheet_label string, status string, rows_loaded int, updated_at timestamp_ntz",
    "load_log": """log_id bigint, batch_id bigint, company_id bigint, feed string, sheet_label string,
        target_table string, rows_loaded int, status string, error_msg string, started_at timestamp_ntz,
        finished_at timestamp_ntz""",
    "landing_files": "file_path string, company_id bigint, modified_at timestamp_ntz, file_bytes binary",
    "stored_ledger": """row_key bigint, company_id bigint, account_no string, posting_date date, voucher_no string,
        description string, reciprocal_account string, partner_code string, debit_amount decimal(18,2),
        credit_amount decimal(18,2), batch_id bigint, loaded_at timestamp_ntz""",
    "run_requests": """request_id bigint, company_id bigint, requested_at timestamp_ntz, request_kind string,
        report_group string, feeds array<string>, target_date date""",
    "export_requests": """export_id bigint, company_id bigint, requested_at timestamp_ntz, use_bookmark boolean,
        from_text string, to_text string""",
    # Columns after load_mode and after dtype are optional and fall back to the Feed and Field defaults.
    "feed_sheets": """spec_no bigint, feed string, file_pattern string, report_group string, sheet_label string,
        all_sheets boolean, header_row int, header_depth int, target_table string, load_mode string,
        transform string, date_column string, upsert_key array<string>, check_lengths boolean,
        delete_condition string, surrogate_key string""",
    "feed_fields": """field_no bigint, feed string, source_header string, target_column string, dtype string,
        optional boolean, nullable boolean, other_headers array<string>""",
    "feed_terms": "term_no bigint, list_name string, term string, mapped_to string",
}

MAX_CONFIG_ROWS = 10_000


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, source_dir: str, name: str, **options
) -> DataFrame:
    """Read an input table as a streaming Parquet file source."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    # The file source requires a directory or a glob, so use a glob if the table is a single file or doesn't exist yet.
    source = Folder(spark, source_dir)
    is_directory = source.exists(f"{name}.parquet") and not source.is_file(
        f"{name}.parquet"
    )
    return reader.parquet(
        f"{source_dir}/{name}.parquet"
        if is_directory
        else f"{source_dir}/{name}[.]parquet"
    )


def read_config(spark: SparkSession, source_dir: str) -> Config:
    """Load and validate the configuration from the ``feed_sheets``, ``feed_fields`` and ``feed_terms`` tables."""
    sheet_rows, field_rows, term_rows = _collect_config_rows(
        spark, source_dir, ["feed_sheets", "feed_fields", "feed_terms"]
    )
    specs = defaultdict(list)
    fields = defaultdict(list)
    terms = defaultdict(dict)
    for row in sheet_rows:
        specs[row.feed].append(row)
    for row in field_rows:
        options = (
            bool(row.optional),
            row.nullable is not False,
            tuple(row.other_headers or ()),
        )
        fields[row.feed].append(
            Field(row.source_header, row.target_column, row.dtype, *options)
        )
    for row in term_rows:
        terms[row.list_name].setdefault(row.term, row.mapped_to)
    return Config(
        tuple(_build_feed(rows, fields[name]) for name, rows in specs.items()),
        dict(terms),
    )


def read_yaml_config(spark: SparkSession, path: str) -> Config:
    """Load the configuration from a YAML file instead of tables. Requires PyYAML."""
    import yaml

    parent_dir, _, name = str(path).rpartition("/")
    return Config.from_dict(
        yaml.safe_load(Folder(spark, parent_dir or ".").read_text(name))
    )


def _collect_config_rows(
    spark: SparkSession, source_dir: str, table_names: list[str]
) -> Iterator[list[Row]]:
    """Collect all tables in a single task and yield each table's rows, sorted by its first column."""
    config_df = union_all(
        read_input(spark, source_dir, name).selectExpr(f"struct(*) AS {name}")
        for name in table_names
    )
    collected_rows = config_df.coalesce(1).take(len(table_names) * MAX_CONFIG_ROWS + 1)
    for name in table_names:
        rows = [row[name] for row in collected_rows if row[name] is not None]
        if len(rows) > MAX_CONFIG_ROWS:
            raise ConfigError(
                f"{name} has more than {MAX_CONFIG_ROWS} rows, too many for a configuration table"
            )
        yield sorted(rows, key=lambda row: row[0])


def _build_feed(specs: list[Row], fields: list[Field]) -> Feed:
    first_spec = specs[0]
    if any(spec.load_mode != first_spec.load_mode for spec in specs):
        raise ConfigError(f"{first_spec.feed}: its sheets name different load modes")
    return Feed(
        name=first_spec.feed,
        file_pattern=first_spec.file_pattern,
        target_table=first_spec.target_table,
        sheets=tuple(Sheet(spec.sheet_label, spec.header_row) for spec in specs),
        fields=tuple(fields),
        load_mode=first_spec.load_mode,
        report_group=first_spec.report_group,
        all_sheets=first_spec.all_sheets,
        header_depth=first_spec.header_depth,
        transform=first_spec.transform,
        date_column=first_spec.date_column,
        upsert_key=tuple(first_spec.upsert_key or ()),
        check_lengths=bool(first_spec.check_lengths),
        delete_condition=first_spec.delete_condition,
        surrogate_key=first_spec.surrogate_key or Feed.surrogate_key,
    )
