"""Report queries over the warehouse in ``folder``. Results are written to ``output`` or a new shared temp folder."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.reports import dashboard, publishing
from ordermill.reports.catalog import select_reports
from ordermill.session import new_temp_path
from ordermill.warehouse.tables import read_warehouse


def publish_reports(
    spark: SparkSession, folder: str, *, report: str = "all", output: str | None = None
) -> DataFrame:
    """Write one report or all eight as CSV, and return the label and primary metric of each written row."""
    reports = select_reports(report)
    output = output or new_temp_path(spark, "reports")
    publishing.publish_reports(read_warehouse(spark, folder), output, reports)
    return publishing.build_report_digest(spark, output, reports)


def dashboard_feed(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Publish the dashboard JSON files and return one row per report cell."""
    output = output or new_temp_path(spark, "dashboard")
    dashboard.publish_feed(read_warehouse(spark, folder), output)
    return dashboard.read_feed_cells(spark, output)


def dashboard_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's summary KPIs."""
    return dashboard.overview(read_warehouse(spark, folder))
