"""The command line. It exits with 1 if any part of the work failed, and with 2 if it was called wrongly."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from ordermill import jobs
from ordermill.analyses.catalog import SUITES
from ordermill.functions import dates
from ordermill.plans import sql_file, suites
from ordermill.plans.outcomes import build_preview, summarize_error
from ordermill.plans.refresh import STAGES, Refresh
from ordermill.quality.defects import build_export_with_defects
from ordermill.reports import publishing
from ordermill.reports.catalog import REPORT_NAMES, select_reports
from ordermill.reports.rendering import render_table
from ordermill.schema import TABLES
from ordermill.session import build_session, new_temp_path, map_in_parallel
from ordermill.sources.csv import read_csv, write_csv
from ordermill.warehouse.tables import Warehouse, read_warehouse

Command = Callable[[SparkSession, Namespace], bool]

log = logging.getLogger("ordermill")

_JOB_OPTIONS = (
    "as_of",
    "cutoff",
    "date_formats",
    "every",
    "one_line_records",
    "output",
)


def main(arguments: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command is None:
        _list_jobs()
        return 0
    if options.command is run:
        for name in _get_job_options(options).keys() - jobs.get_option_names(
            jobs.get_all_jobs()[options.job]
        ):
            parser.error(f"{options.job} does not take --{name.replace('_', '-')}")

    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    log.setLevel(logging.DEBUG if options.verbose else logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or build_session(options.master)
        spark.sparkContext.setLogLevel("WARN" if options.verbose else "ERROR")
        return 0 if options.command(spark, options) else 1
    except Exception as error:
        log.debug("The command failed.", exc_info=True)
        print(summarize_error(error), file=sys.stderr)
        return 1


def refresh(spark: SparkSession, options: Namespace) -> bool:
    """Validate and clean an export, load the warehouse, and save all analyses and reports; resumes after a stop."""
    job = Refresh(
        spark, options.folder, options.output, options.as_of, options.date_formats or ()
    )
    if options.stage:
        job.run_stage(options.stage)
    else:
        job.run(options.through)
    return True


def analyze(spark: SparkSession, options: Namespace) -> bool:
    """Save and preview one suite of analyses, or all four."""
    outcomes = suites.run_suite(
        _warehouse(spark, options), options.output, options.suite
    )
    return all(outcome.succeeded for outcome in outcomes)


def report(spark: SparkSession, options: Namespace) -> bool:
    """Print one business report or all eight, and save them as CSV."""
    reports = select_reports(options.report)
    output = options.output or new_temp_path(spark, "reports")
    publishing.publish_reports(_warehouse(spark, options), output, reports)
    for chosen in reports:
        lines = (
            publishing.read_report(spark, output, chosen)
            .orderBy("line_no")
            .drop("line_no")
        )
        print(
            f"## {chosen.name}\n{render_table(chosen.headers, lines.toLocalIterator())}\n"
        )
    return True


def sql(spark: SparkSession, options: Namespace) -> bool:
    """Run a file of SQL statements on the warehouse and preview each result."""
    script = sql_file.read_script(spark, options.file)
    outcomes = sql_file.run_script(
        sql_file.create_sql_session(spark, options.folder, options.as_of), script
    )
    return all(outcome.succeeded for outcome in outcomes)


def seed(spark: SparkSession, options: Namespace) -> bool:
    """Write the warehouse as a CSV export with known defects, to rehearse a refresh at full size."""
    export = build_export_with_defects(
        read_warehouse(spark, options.folder), options.as_of
    )
    map_in_parallel(
        spark,
        lambda table: write_csv(
            export[table], f"{options.output}/{table.name}.csv", "error"
        ),
        TABLES,
    )
    return True


def run(spark: SparkSession, options: Namespace) -> bool:
    """Run any one job and preview its result."""
    job = jobs.get_all_jobs()[options.job]
    result = job(
        spark,
        options.folder,
        **{**jobs.get_current_time_options(job), **_get_job_options(options)},
    )
    if options.save and options.format == "csv":
        write_csv(result, options.save, "error")
        result = read_csv(spark, options.save, result.schema)
    elif options.save:
        result.write.save(options.save, options.format, "error")
        result = spark.read.load(options.save, options.format, result.schema)
    print(build_preview(result, options.rows))
    return True


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    warehouse = read_warehouse(spark, options.folder)
    return (
        warehouse.without_future_orders(options.until) if options.until else warehouse
    )


def _get_job_options(options: Namespace) -> dict:
    return {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(options, name)) is not None
    }


def _list_jobs() -> None:
    for package in jobs.PACKAGES:
        print(package)
        for name, job in jobs.get_package_jobs(package).items():
            print(f"  {name:30}{job.__doc__}")


def _time(text: str) -> datetime:
    time = dates.now() if text == "now" else datetime.fromisoformat(text)
    if time.tzinfo:
        raise ValueError("Shop times have no zone.")
    return time


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ordermill", description="Order analytics on Spark.")
    parser.add_argument(
        "--master", help="the Spark master, where spark-submit does not set it"
    )
    parser.add_argument(
        "--verbose",
        action="store_true",
        help="show Spark's warnings and the stack of any error",
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("jobs", help="List the jobs that run can start.").set_defaults(
        command=None
    )

    def add(command: Command, *paths: str) -> ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        for path in paths:
            added.add_argument(path)
        return added

    as_of = {
        "type": _time,
        "metavar": "TIME",
        "help": "the ISO time after which orders are future (default: now)",
    }

    refreshing = add(refresh, "folder", "output")
    refreshing.add_argument("--stage", choices=STAGES, help="run this stage alone")
    refreshing.add_argument(
        "--through", choices=STAGES, default=STAGES[-1], help="stop after this stage"
    )
    analyzing = add(analyze, "folder", "output")
    analyzing.add_argument("--suite", choices=("all", *SUITES), default="all")
    reporting = add(report, "folder")
    reporting.add_argument("--report", choices=("all", *REPORT_NAMES), default="all")
    reporting.add_argument("--output", help="the folder to save to")
    for reading in (analyzing, reporting):
        reading.add_argument(
            "--until",
            type=_time,
            metavar="TIME",
            help="leave out orders dated after this, or now",
        )
    for timed in (add(sql, "folder", "file"), add(seed, "folder", "output")):
        timed.add_argument("--as-of", default="now", **as_of)

    running = add(run)
    running.add_argument("job", choices=jobs.get_all_jobs(), metavar="job")
    running.add_argument("folder")
    for cleaning in (refreshing, running):
        cleaning.add_argument("--as-of", **as_of)
        cleaning.add_argument(
            "--date-formats",
            nargs="+",
            metavar="PATTERN",
            help="more formats of order dates",
        )
    running.add_argument(
        "--one-line-records",
        action="store_const",
        const=True,
        help="split CSV files at any line",
    )
    running.add_argument(
        "--rows", type=int, default=50, help="how many rows to show (default: 50)"
    )
    running.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        metavar="DAY",
        help="the first day that a model predicts",
    )
    running.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a stream running, as in --every '1 minute'",
    )
    running.add_argument(
        "--output", help="the folder in which the job keeps its own tables"
    )
    running.add_argument(
        "--save", metavar="PATH", help="a new path to write the whole result to"
    )
    running.add_argument(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="the format of --save",
    )
    return parser
