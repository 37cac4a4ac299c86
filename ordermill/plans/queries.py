"""Multi-step jobs that run on a folder of tables. ``output`` defaults to a new folder in shared temporary storage."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import sql_file, suites
from ordermill.plans.deliveries import IncrementalLoader
from ordermill.plans.refresh import AUDITED_STAGES, Refresh
from ordermill.reports.publishing import build_report_digest
from ordermill.schema import DEFAULT_AS_OF
from ordermill.session import new_temp_path
from ordermill.warehouse.tables import read_warehouse


def full_refresh(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Run the full pipeline from export to saved reports, and return the label and main metric of each report row."""
    pipeline = Refresh(spark, folder, output or new_temp_path(spark, "refresh"), as_of)
    pipeline.run()
    return build_report_digest(spark, pipeline.reports_folder)


def refresh_audit(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime | None = DEFAULT_AS_OF,
    output: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Validate, clean and load the export, and return the saved audit report that accounts for every raw row."""
    pipeline = Refresh(
        spark, folder, output or new_temp_path(spark, "refresh"), as_of, date_formats
    )
    pipeline.run(until=AUDITED_STAGES[-1])
    return pipeline.audit()


def apply_delivery(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Merge the export into the persistent warehouse, update the customer history and republish the reports."""
    loader = IncrementalLoader(
        output or new_temp_path(spark, "deliveries"), seed=read_warehouse(spark, folder)
    )
    return loader.digest(loader.apply_export(folder, as_of))


def run_analyses(
    spark: SparkSession, folder: str, *, suite: str = "all", output: str | None = None
) -> DataFrame:
    """Run one analysis suite or all four, save the results, and return the status of each analysis."""
    outcomes = suites.run_suite(
        read_warehouse(spark, folder), output or new_temp_path(spark, "analyses"), suite
    )
    return suites.outcome_table(spark, outcomes)


def run_sql_file(
    spark: SparkSession,
    folder: str,
    *,
    path: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run a SQL file (by default the bundled checkup script) against the warehouse and preview each result."""
    outcomes = sql_file.run_script(
        sql_file.create_sql_session(spark, folder, as_of),
        sql_file.read_script(spark, path),
    )
    return sql_file.build_outcome_table(spark, outcomes)


def run_sql_scripts(
    spark: SparkSession, folder: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run every script stored in the sql_scripts table and preview each result."""
    return sql_file.run_stored_scripts(spark, folder, as_of)
