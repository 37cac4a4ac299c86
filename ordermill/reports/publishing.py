"""Write reports as CSV files and read them back."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermill.operators.counting import union_all
from ordermill.reports.catalog import REPORTS, Field, Report
from ordermill.session import map_in_parallel
from ordermill.sources.csv import read_csv, write_csv
from ordermill.warehouse.tables import Warehouse

_LINE_NO = Field("line_no", "bigint", "Line")


def publish_reports(
    warehouse: Warehouse, folder: str, reports: Sequence[Report] = REPORTS
) -> None:
    """Write each report to ``<folder>/<name>`` as CSV with headers, overwriting any previous output."""
    source = warehouse.sharing() if len(reports) > 1 else warehouse

    def publish_report(report: Report) -> None:
        report_df = report.lines(source).select(
            *map(_format_for_display, (_LINE_NO, *report.fields))
        )
        write_csv(report_df, f"{folder}/{report.name}")

    map_in_parallel(warehouse.spark, publish_report, reports)


def read_report(spark: SparkSession, folder: str, report: Report) -> DataFrame:
    """Read a published report, with the same columns as :meth:`Report.lines`."""
    fields = (_LINE_NO, *report.fields)
    schema = ", ".join(f"`{field.header}` {field.data_type}" for field in fields)
    report_df = read_csv(spark, f"{folder}/{report.name}", schema, keep_empty_text=True)
    return report_df.toDF(*(field.name for field in fields))


def build_report_digest(
    spark: SparkSession, folder: str, reports: Sequence[Report] = REPORTS
) -> DataFrame:
    """Return the label and primary metric for every row of the published reports."""
    return union_all(
        read_report(spark, folder, report).selectExpr(
            f"'{report.name}' AS report",
            "line_no",
            f"CAST({report.label} AS string) AS label",
            f"CAST({report.figure} AS double) AS figure",
        )
        for report in reports
    )


def _format_for_display(field: Field) -> Column:
    """Alias a field to its header. Doubles are formatted with two decimal places and no scientific notation."""
    value_sql = (
        f"CAST({field.name} AS decimal(38,2))"
        if field.data_type == "double"
        else field.name
    )
    return expr(f"{value_sql} AS `{field.header}`")
