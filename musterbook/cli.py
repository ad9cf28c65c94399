"""Command-line interface. See ``python -m musterbook --help``."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from musterbook.model import SCHEMAS, STAR_TABLES
from musterbook.operators.aliases import DEFAULT_ALIASES, Aliases, load_aliases
from musterbook.operators.constraints import audit_constraints
from musterbook.plans import cleanup, ingest, setup, staged_import
from musterbook.plans.export import export_labor_metrics
from musterbook.queries.catalog import QUERIES
from musterbook.runtime import build_session
from musterbook.sources.dataset import Dataset
from musterbook.sources.landing import scan_folder
from musterbook.sources.warehouse import Warehouse
from musterbook.sources.workbooks import decode_workbook_reports
from musterbook.streaming.ingest import stream_reports

# A command returns an error message on failure, or None on success.
Command = Callable[[SparkSession, argparse.Namespace], str | None]


def _read_aliases(spark: SparkSession, args: argparse.Namespace) -> Aliases:
    if not args.aliases:
        return DEFAULT_ALIASES
    return load_aliases(
        spark.read.schema(SCHEMAS["header_aliases"]).parquet(args.aliases)
    )


def _open_existing_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    """Open the warehouse, or exit if it has no tables. Missing tables read as empty, which would hide a wrong path."""
    warehouse = Warehouse(spark, args.warehouse)
    if not any(table.exists() for table in warehouse.tables.values()):
        raise SystemExit(f"There is no warehouse at {args.warehouse}")
    return warehouse


def _show_ingest_summary(results: DataFrame) -> None:
    results.groupBy("status").agg(
        count("*").alias("reports"), F.sum("rows_inserted").alias("rows_inserted")
    ).show()


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the warehouse tables if they do not exist."""
    seed_dataset = Dataset(spark, args.rows_from) if args.rows_from else None
    setup.create_star_schema(spark, args.warehouse, args.reset, seed_dataset)


def ingest_workbooks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest each file in a folder as an .xlsx workbook, rejecting invalid files."""
    warehouse = Warehouse(spark, args.warehouse)
    _show_ingest_summary(
        ingest.ingest_workbooks(
            warehouse, args.folder, args.date, _read_aliases(spark, args)
        )
    )


def ingest_payloads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest each file in a folder as a JSON payload with a base64-encoded workbook, rejecting invalid files."""
    _show_ingest_summary(
        ingest.ingest_payloads(
            Warehouse(spark, args.warehouse), args.folder, _read_aliases(spark, args)
        )
    )


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the workbooks and JSON payloads added to the landing folders since the last run."""
    warehouse = Warehouse(spark, args.warehouse)
    aliases = _read_aliases(spark, args)
    stream_reports(
        warehouse, args.workbooks, args.checkpoint, aliases, args.every, args.payloads
    ).awaitTermination()


def errors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first errors for rejected uploads, or write the full error log."""
    _show_or_write(ingest.get_error_log(Warehouse(spark, args.warehouse)), args.output)


def stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append rows from a folder of workbooks to the staging table for later import."""
    warehouse = Warehouse(spark, args.warehouse)
    reports = decode_workbook_reports(scan_folder(spark, args.folder))
    _show_ingest_summary(
        staged_import.stage_rows(
            warehouse, reports.rows, _read_aliases(spark, args), reports.uploads
        )
    )


def import_staging(spark: SparkSession, args: argparse.Namespace) -> str | None:
    """Load all staged rows into the star schema for one snapshot date."""
    return staged_import.process_import(
        _open_existing_warehouse(spark, args), args.date
    ).reason


def canonicalize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the spelling variants of factories, sites and products."""
    cleanup.canonicalize_warehouse(_open_existing_warehouse(spark, args)).groupBy(
        "table_name", "rule"
    ).count().show()


def audit(spark: SparkSession, args: argparse.Namespace) -> str | None:
    """Validate the star schema's constraints and fail on any violation."""
    tables = _open_existing_warehouse(spark, args).tables
    violations = (
        audit_constraints({name: tables[name].read() for name in STAR_TABLES})
        .filter("bad_rows > 0")
        .collect()
    )
    return (
        "\n".join(
            f"{row.table_name}: {row.bad_rows} rows break {row.rule}"
            for row in sorted(violations)
        )
        or None
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the star schema as one denormalized Parquet table, replacing the folder's previous export."""
    warehouse = _open_existing_warehouse(spark, args)
    export_labor_metrics(warehouse.facts.read(), warehouse.members(), args.folder)


def fold_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact fact changes from small loads into their date partitions."""
    _open_existing_warehouse(spark, args).facts.fold()


def list_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List obsolete staging and star schema folders, which are safe to delete when no job is running."""
    for table in _open_existing_warehouse(spark, args).tables.values():
        for folder in table.unused_folders():
            print(folder)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a dataset folder and show the first rows or write the full result."""
    _show_or_write(QUERIES[args.name](spark, args.folder), args.output)


ARGUMENTS = {
    "warehouse": {"help": "the warehouse's folder"},
    "folder": {},
    "checkpoint": {"help": "a folder in which the stream keeps its progress"},
    "name": {"choices": QUERIES, "metavar": "name", "help": ", ".join(QUERIES)},
    "--aliases": {
        "help": "a Parquet table of alias_id, field_name and header, instead of the built-in aliases"
    },
    "--date": {
        "help": "the snapshot date as YYYY-MM-DD; a workbook's dated banner goes before it"
    },
    "--every": {"help": "keep watching at this interval, such as '1 minute'"},
    "--output": {"help": "a new folder for the result, as Parquet"},
    "--payloads": {"help": "a landing folder of JSON uploads"},
    "--workbooks": {
        "help": "a landing folder of workbooks; those in time_date=YYYY-MM-DD/ ask for that date"
    },
    "--reset": {"action": "store_true", "help": "drop the tables first"},
    "--rows-from": {
        "help": "a dataset folder whose rows are copied into newly created tables"
    },
}

COMMANDS: dict[Command, tuple[str, ...]] = {
    init: ("warehouse", "--reset", "--rows-from"),
    ingest_workbooks: ("warehouse", "folder", "--date", "--aliases"),
    ingest_payloads: ("warehouse", "folder", "--aliases"),
    watch: (
        "warehouse",
        "checkpoint",
        "--workbooks",
        "--payloads",
        "--every",
        "--aliases",
    ),
    errors: ("warehouse", "--output"),
    stage: ("warehouse", "folder", "--aliases"),
    import_staging: ("warehouse", "--date"),
    canonicalize: ("warehouse",),
    audit: ("warehouse",),
    export: ("warehouse", "folder"),
    fold_changes: ("warehouse",),
    list_unused: ("warehouse",),
    query: ("name", "folder", "--output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="musterbook", description="Load workforce reports into a star schema."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)
    if error := args.command(build_session(), args):
        print(error, file=sys.stderr)
    return 1 if error else 0
