"""Command-line interface. Every command exits with 0 on success and 1 if a quality check fails."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rentmill.catalog import find_jobs
from rentmill.jobs.build import build_report, build_warehouse
from rentmill.jobs.compaction import MAX_FILE_ROWS, compact_by_month
from rentmill.jobs.database_loads import load_daily_runs
from rentmill.jobs.file_ledger import IncrementalLoader
from rentmill.jobs.file_loads import bronze_ingest
from rentmill.jobs.refresh import audit_warehouse, refresh
from rentmill.plans.layout import LAYERS
from rentmill.quality.checks import ERROR_AFTER, WARN_AFTER, QualityError
from rentmill.quality.runs import build_freshness_report
from rentmill.quality.suite import DECLARED_TESTS, load_data_tests_from_yaml
from rentmill.session import build_session
from rentmill.settings import Run, load_specs_from_yaml
from rentmill.sources.database import Database, jdbc_export
from rentmill.sources.deliveries import read_landing_folder
from rentmill.sources.warehouse import Table, Warehouse
from rentmill.streaming import ingest, monitors, rents
from rentmill.streaming.feed import read_feed_stream
from rentmill.workspace import releasing_snapshots

log = logging.getLogger(__name__)

STREAMING_JOBS = {
    "layers": ingest.land_in_layers,
    "records": ingest.keep_first_deliveries,
    "latest": ingest.track_latest_listings,
    "quality": monitors.track_hourly_quality,
    "activity": monitors.track_activity,
    "signals": rents.track_suburb_signals,
    "prices": rents.track_rents,
    "alerts": rents.raise_rent_alerts,
}

Arguments = argparse.Namespace


def ingest_command(warehouse: Warehouse, args: Arguments) -> None:
    """Load the CSV file of each configured source into its Bronze table."""
    specs = load_specs_from_yaml(args.config)
    run = _run_from_args(args)
    target = Database.from_environment() if args.database else warehouse
    for name in args.dataset or specs:
        spec = specs[name]
        path = f"{args.input}/{args.file or spec.source_file}"
        bronze_ingest(warehouse.spark, spec, path, target, run)


def load_command(warehouse: Warehouse, args: Arguments) -> None:
    """Incrementally load new files from a landing folder."""
    loader = IncrementalLoader(
        warehouse, list(load_specs_from_yaml(args.config).values())
    )
    loader.load(read_landing_folder(warehouse.spark, args.input), _run_from_args(args))


def load_database_command(warehouse: Warehouse, args: Arguments) -> None:
    """Load a landing folder into the database at RENTMILL_JDBC_URL, by source and day."""
    files_df = read_landing_folder(warehouse.spark, args.input)
    specs = list(load_specs_from_yaml(args.config).values())
    database = Database.from_environment()
    report_df = load_daily_runs(
        files_df, specs, database, args.target, args.strategy, _run_from_args(args)
    )
    _write_or_show(report_df, args)
    if stopped_count := report_df.where(col("outcome") != "loaded").count():
        raise QualityError(f"{stopped_count} runs were stopped.")


def compact_command(warehouse: Warehouse, args: Arguments) -> None:
    """Compact small Bronze files into larger files partitioned by month."""
    compact_by_month(_resolve_table(warehouse, args.bronze), args.max_file_rows)


def build_command(warehouse: Warehouse, args: Arguments) -> None:
    """Rebuild the Silver and Gold tables from Bronze."""
    build_warehouse(_resolve_table(warehouse, args.bronze), warehouse, args.run_id)
    _write_or_show(build_report(warehouse), args)


def check_command(warehouse: Warehouse, args: Arguments) -> None:
    """Run the data tests on the stored Silver and Gold tables."""
    tests = load_data_tests_from_yaml(args.tests) if args.tests else DECLARED_TESTS
    _report_check_results(audit_warehouse(warehouse, tests), "fail", args)


def refresh_command(warehouse: Warehouse, args: Arguments) -> None:
    """Rebuild all layers from a landing folder and run the data tests."""
    files_df = read_landing_folder(warehouse.spark, args.input)
    specs = list(load_specs_from_yaml(args.config).values())
    _report_check_results(
        refresh(files_df, specs, warehouse, _run_from_args(args)), "fail", args
    )


def freshness_command(warehouse: Warehouse, args: Arguments) -> None:
    """Check the freshness of Bronze and each of its sources."""
    bronze_df = _resolve_table(warehouse, args.bronze).read()
    thresholds = {"warn_after": args.warn_hours, "error_after": args.error_hours}
    _report_check_results(
        build_freshness_report(bronze_df, args.time, **thresholds), "error", args
    )


def sql_command(warehouse: Warehouse, args: Arguments) -> None:
    """Run a Spark SQL query on the stored tables, referenced as <layer>.<table>."""
    warehouse.register(*LAYERS)
    _write_or_show(warehouse.spark.sql(args.statement), args)


def publish_command(warehouse: Warehouse, args: Arguments) -> None:
    """Export a stored table to the database at RENTMILL_JDBC_URL."""
    df = _resolve_table(warehouse, args.table).read()
    jdbc_export(
        df, Database.from_environment(), args.target or args.table, args.strategy
    )


def stream_command(warehouse: Warehouse, args: Arguments) -> None:
    """Run a streaming job on the feed files in a landing folder."""
    writer = STREAMING_JOBS[args.job](
        read_feed_stream(warehouse.spark, args.input), warehouse
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def run_command(warehouse: Warehouse, args: Arguments) -> None:
    """Run one of the listed jobs on a folder of input tables."""
    job = find_jobs()[args.job]
    options = {
        "warehouse_dir": warehouse.root,
        "run": _run_from_args(args),
        "as_of": args.time,
    }
    kwargs = {
        name: options[name]
        for name in inspect.signature(job).parameters
        if name in options
    }
    _write_or_show(job(warehouse.spark, args.input, **kwargs), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="rentmill", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the jobs that 'run' knows.")
    default_run = Run()
    shared_options = {
        "config": {"required": True, "help": "YAML file that describes the sources"},
        "input": {"required": True, "help": "folder to read from"},
        "bronze": {
            "default": "bronze.bronze_rentals",
            "help": "<layer>.<table> of Bronze",
        },
        "run-id": {
            "default": default_run.run_id,
            "help": "give a stopped run's id to resume it",
        },
        "time": {
            "default": default_run.ingested_at,
            "type": _parse_timestamp,
            "help": "ISO time; now",
        },
        "output": {"help": "new folder for the whole result as Parquet"},
        "rows": {
            "default": 50,
            "type": int,
            "help": "rows to print if there is no --output",
        },
    }

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        target = command.add_mutually_exclusive_group(
            required=name not in ("run", "load-database")
        )
        target.add_argument("--warehouse", help="root of the tables")
        if name == "ingest":
            target.add_argument(
                "--database", action="store_true", help="that at RENTMILL_JDBC_URL"
            )
        for option in options:
            command.add_argument(f"--{option}", **shared_options[option])
        return command

    load_options = ("config", "input", "run-id", "time")
    output_options = ("output", "rows")
    command = add_command("ingest", ingest_command, *load_options)
    command.add_argument("--dataset", action="append", help="load only this source")
    command.add_argument("--file", help="file to read instead of the configured one")
    add_command("load", load_command, *load_options)
    command = add_command(
        "load-database", load_database_command, *load_options, *output_options
    )
    command.add_argument(
        "--target", default="bronze_rentals", help="table in the database"
    )
    command.add_argument("--strategy", default="append", help="or truncate_and_insert")
    command = add_command("compact", compact_command, "bronze")
    command.add_argument("--max-file-rows", type=int, default=MAX_FILE_ROWS)
    add_command("build", build_command, "bronze", "run-id", *output_options)
    command = add_command("test", check_command, *output_options)
    command.add_argument(
        "--tests", help="YAML file with tests to run instead of the standard ones"
    )
    add_command("refresh", refresh_command, *load_options, *output_options)
    command = add_command(
        "freshness", freshness_command, "bronze", "time", *output_options
    )
    command.add_argument("--warn-hours", type=_parse_hours, default=WARN_AFTER)
    command.add_argument("--error-hours", type=_parse_hours, default=ERROR_AFTER)
    add_command("sql", sql_command, *output_options).add_argument("statement")
    command = add_command("publish", publish_command)
    command.add_argument("table", help="<layer>.<table>")
    command.add_argument("--target", help="name in the database, if it differs")
    command.add_argument("--strategy", default="truncate_and_insert", help="or append")
    command = add_command("stream", stream_command, "input")
    command.add_argument("job", choices=STREAMING_JOBS)
    command.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    command = add_command(
        "run", run_command, "input", "run-id", "time", *output_options
    )
    command.add_argument("job", choices=find_jobs(), metavar="job")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in find_jobs().items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if "run_id" in args:
        log.info("This is run %s.", args.run_id)
    spark = spark or build_session()
    try:
        with releasing_snapshots(spark):
            args.handler(Warehouse(spark, args.warehouse), args)
    except QualityError as error:
        log.error("%s", error)
        return 1
    return 0


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _run_from_args(args: Arguments) -> Run:
    return Run(args.run_id, args.time)


def _resolve_table(warehouse: Warehouse, qualified_name: str) -> Table:
    layer, _, name = qualified_name.rpartition(".")
    return warehouse.table(layer, name)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def _report_check_results(
    report_df: DataFrame, failure_status: str, args: Arguments
) -> None:
    _write_or_show(report_df, args)
    if failure_count := report_df.where(col("status") == failure_status).count():
        raise QualityError(
            f"{failure_count} checks ended with status {failure_status!r}."
        )
