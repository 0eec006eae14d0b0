"""Command-line interface: ``python -m finsheet JOB --source DIR [--warehouse DIR] [job options]``.

Exits with status 1 if any batch was rejected during a load, retry or rollback, and 2 on a usage error.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from finsheet.catalog import get_entry_points
from finsheet.config import ConfigError
from finsheet.jobs.housekeeping import compact_tables, create_tables, generate_table_ddl
from finsheet.plans.loader import REFUSED_BATCHES
from finsheet.plans.workspace import Workspace
from finsheet.reports.inspection import dry_run
from finsheet.session import session_builder
from finsheet.sources.inputs import read_yaml_config
from finsheet.sources.landing import COMPANY_PATH_PATTERN, LandingFolder
from finsheet.sources.warehouse import Warehouse
from finsheet.streaming.runner import Pace

# Maps a job parameter's type annotation to the argparse keyword arguments for its option.
OPTION_KWARGS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "str": {},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Iterable[str]": {"nargs": "+", "metavar": "NAME"},
    "Sequence[int]": {"nargs": "+", "type": int, "metavar": "ID"},
    "Pace": {
        "type": lambda interval: Pace(poll_every=interval),
        "metavar": "'5 minutes'",
    },
}


def show_table(
    work: Workspace,
    table: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Read a warehouse table, optionally filtering a dated target table to a date range."""
    if table in ("batch_registry", "batch_sheets", "load_log"):
        return work.control(table)
    star = work.star()
    if table not in star.archive.tables or table not in star.state:
        return star.state.read(table)
    return star.table(
        table,
        (
            (first_day or date.min, last_day or date.max)
            if first_day or last_day
            else None
        ),
    )


def show_definitions(work: Workspace, feeds: Iterable[str] | None = None) -> list[str]:
    """Print the CREATE TABLE statements for the target tables without creating them."""
    target_tables = {feed.target_table for feed in work.config.choose(feeds)}
    return [
        f"{ddl};"
        for name, ddl in generate_table_ddl(work.config).items()
        if name in target_tables
    ]


def unused_folders(work: Workspace) -> list[str]:
    """Print the warehouse folders that are not referenced by any current table."""
    return work.warehouse.unused_folders()


WORKSPACE_COMMANDS = (
    create_tables,
    compact_tables,
    dry_run,
    show_table,
    show_definitions,
    unused_folders,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("finsheet").setLevel(logging.INFO)
    output_dir = options.pop("output")
    show_limit = options.pop("show")
    spark = spark or session_builder().getOrCreate()
    warehouse = Warehouse(spark, options.pop("warehouse"))
    initial_rejected_count = warehouse.snapshot().marks.get(REFUSED_BATCHES, 0)
    try:
        result = _run_command(spark, warehouse=warehouse.path, **options)
    except ConfigError as error:
        parser.exit(2, f"configuration error: {error}\n")
    if not isinstance(result, DataFrame):
        for line in result or ():
            print(line)
    elif output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(show_limit, truncate=60)
    if (
        rejected_count := warehouse.snapshot().marks.get(REFUSED_BATCHES, 0)
        - initial_rejected_count
    ):
        parser.exit(
            1,
            f"batches refused: {rejected_count}; see the table load_results in {warehouse.path}\n",
        )


def _run_command(
    spark: SparkSession,
    command: Callable,
    source: str,
    warehouse: str,
    config: str | None,
    landing: str | None,
    company: str,
    as_feed: str | None,
    companies: Sequence[int],
    **command_kwargs,
) -> DataFrame | list[str] | None:
    settings = {"warehouse_dir": warehouse, "companies": companies}
    if config:
        settings["config"] = read_yaml_config(spark, config)
    if landing:
        settings["landing"] = LandingFolder(
            landing, int(company) if company.isdigit() else company
        )
    if as_feed:
        settings["config"] = Workspace(
            spark, source, **settings
        ).config.sending_all_files_to(as_feed)
    if command in WORKSPACE_COMMANDS:
        return command(Workspace(spark, source, **settings), **command_kwargs)
    return command(spark, source, **command_kwargs, **settings)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--source", required=True, metavar="DIR", help="folder of the input tables"
    )
    common.add_argument(
        "--warehouse",
        metavar="DIR",
        help="warehouse folder; by default a new scratch one",
    )
    common.add_argument(
        "--config",
        metavar="FILE",
        help="YAML configuration to use instead of the feed_ tables",
    )
    common.add_argument(
        "--landing",
        metavar="PATH",
        help="workbook or folder to use instead of landing_files",
    )
    common.add_argument(
        "--company",
        default=COMPANY_PATH_PATTERN,
        help="its company id, or a pattern finding it in paths",
    )
    common.add_argument(
        "--as-feed",
        metavar="NAME",
        help="read landing files as this feed, whatever their names",
    )
    common.add_argument(
        "--companies",
        default=(),
        help="report only on these",
        **OPTION_KWARGS_BY_TYPE["Sequence[int]"],
    )
    common.add_argument(
        "--output", metavar="DIR", help="write the result to this new folder as Parquet"
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="otherwise print this many rows",
    )

    parser = argparse.ArgumentParser(
        prog="finsheet", description="Load accounting workbooks into a star schema."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for function in (*get_entry_points().values(), *WORKSPACE_COMMANDS):
        doc = inspect.getdoc(function)
        command = subparsers.add_parser(
            function.__name__,
            parents=[common],
            help=doc.split("\n")[0],
            description=doc,
        )
        command.set_defaults(command=function)
        for name, parameter in inspect.signature(function).parameters.items():
            option_kwargs = OPTION_KWARGS_BY_TYPE.get(
                str(parameter.annotation).removesuffix(" | None")
            )
            if option_kwargs is not None and name != "source_dir":
                flag = f"--{name.replace('_', '-')}"
                required = parameter.default is parameter.empty
                command.add_argument(
                    flag, required=required, default=argparse.SUPPRESS, **option_kwargs
                )
    return parser
