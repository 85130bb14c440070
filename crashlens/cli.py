"""Load road-accident exports into a warehouse and analyse them."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from crashlens import registry
from crashlens.functions.delimited import DELIMITER
from crashlens.plans.catalog import describe_tables
from crashlens.plans.incremental import load_exports
from crashlens.plans.rebuild import rebuild_warehouse, find_removable_folders
from crashlens.quality.files import file_manifest, quarantine
from crashlens.quality.keys import IntegrityError
from crashlens.reports.charts import publish_reports
from crashlens.session import create_session
from crashlens.sources.archive import archive_folder
from crashlens.sources.exports import ExportError
from crashlens.sources.store import TableStore
from crashlens.streaming.ingest import summarise_staged_files, start_ingest
from crashlens.warehouse import StoredWarehouse

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace the warehouse with the contents of a folder of exports."""
    warehouse = rebuild_warehouse(
        spark, args.raw, args.warehouse, args.delimiter, args.resume
    )
    return describe_tables(warehouse).orderBy("table_name")


def load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add a folder of new exports to the warehouse."""
    growth = load_exports(spark, args.raw, args.warehouse, args.delimiter, args.verify)
    return growth.orderBy("table_name")


def inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the files of a raw folder and whether they would load."""
    archive = archive_folder(spark, args.raw)
    if args.quarantine:
        quarantine(archive, TableStore(spark, args.quarantine), args.delimiter)
    return file_manifest(archive).orderBy("file_name")


def watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage each new export that lands in a raw folder, exactly once."""
    start_ingest(
        spark, args.raw, args.staging, args.every, args.delimiter
    ).awaitTermination()
    return summarise_staged_files(TableStore(spark, args.staging)).orderBy("file_name")


def report(spark: SparkSession, args: Namespace) -> None:
    """Run the three standard reports, store them and print them."""
    for name, rows in publish_reports(spark, args.warehouse, args.reports).items():
        print(name)
        rows.orderBy("position").show(args.rows, truncate=False)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL on the warehouse or on any other folder of stored tables."""
    store = TableStore(spark, args.tables)
    for name in store.tables:
        store.read(name).createOrReplaceTempView(name)
    return spark.sql(args.statement)


def analyse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one analysis on the warehouse."""
    return registry.get_analyses()[args.name](
        StoredWarehouse.open(spark, args.warehouse)
    )


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one job on a data folder of feed tables and their line archive."""
    return registry.queries()[args.name](spark, args.data)


def unused(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of stored tables that may be removed while no job is running."""
    for folder in find_removable_folders(spark, args.tables):
        print(folder)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="crashlens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *positionals: str, has_result: bool = True
    ) -> ArgumentParser:
        options = commands.add_parser(command.__name__, help=command.__doc__)
        options.description = command.__doc__
        options.set_defaults(command=command)
        for name in positionals:
            options.add_argument(name)
        if "raw" in positionals:
            options.add_argument(
                "--delimiter", default=DELIMITER, help="default: %(default)s"
            )
        if has_result:
            options.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
        options.add_argument(
            "--rows", type=int, default=50, help="how many rows to print"
        )
        return options

    add(rebuild, "raw", "warehouse").add_argument(
        "--resume",
        action="store_true",
        help="finish a stopped rebuild of the same exports",
    )
    add(load, "raw", "warehouse").add_argument(
        "--verify", action="store_true", help="audit all keys before publishing"
    )
    add(inspect, "raw").add_argument(
        "--quarantine", help="store malformed lines in this folder"
    )
    add(watch, "raw", "staging").add_argument(
        "--every", help="keep polling, e.g. '1 minute'"
    )
    add(report, "warehouse", "reports", has_result=False)
    add(sql, "tables", "statement")
    named = {"metavar": "name", "help": "one of: %(choices)s"}
    add(analyse, "warehouse").add_argument(
        "name", choices=sorted(registry.get_analyses()), **named
    )
    add(run, "data").add_argument("name", choices=sorted(registry.queries()), **named)
    add(unused, "tables", has_result=False)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    try:
        result = args.command(create_session(), args)
    except (ExportError, IntegrityError, FileNotFoundError) as error:
        print(f"crashlens: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0
