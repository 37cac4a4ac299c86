"""Publish dashboard data as static JSON files that any web server or object store can serve.

A feed folder contains ``overview.json``, the list of report names in ``reports.json``, and one
``report/<name>.json`` per report, of the form ``{"headers": [...], "rows": [[...], ...]}``.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ordermill.functions import money
from ordermill.operators.counting import union_all
from ordermill.reports.catalog import REPORT_NAMES, REPORTS, Report
from ordermill.session import new_temp_path, map_in_parallel
from ordermill.sources import files
from ordermill.warehouse import facts
from ordermill.warehouse.tables import Warehouse


def overview(warehouse: Warehouse) -> DataFrame:
    """Return one row of KPIs: orders with a purchase, their customers and revenue, and the total product count."""
    totals_df = facts.order_values(warehouse).agg(
        expr("count(*) AS total_orders"),
        expr("count(DISTINCT customer_id) AS total_customers"),
        money.round_for_report("sum(revenue)").alias("total_revenue"),
        money.ratio("sum(revenue)", "count(revenue)").alias("average_order_value"),
    )
    return totals_df.withColumn(
        "total_products", warehouse.products.selectExpr("count(*)").scalar()
    )


def publish_feed(warehouse: Warehouse, folder: str) -> None:
    """Write all dashboard JSON files, overwriting existing ones. Empty reports still include their headers."""
    shared_warehouse = warehouse.sharing()

    def publish_document(report: Report | None) -> None:
        if report is None:
            _write_document(overview(shared_warehouse), f"{folder}/overview.json")
        else:
            _write_document(
                _build_document(report, report.lines(shared_warehouse)),
                _report_path(folder, report),
            )

    map_in_parallel(warehouse.spark, publish_document, (*REPORTS, None))
    files.write_text(
        warehouse.spark, f"{folder}/reports.json", json.dumps({"reports": REPORT_NAMES})
    )


def read_feed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per published report cell. Strings and IDs go in ``text_value``, metrics in ``number_value``."""

    def read_report_rows(report: Report) -> DataFrame:
        document_df = spark.read.json(
            _report_path(folder, report),
            "headers array<string>, rows array<array<string>>",
        )
        return document_df.selectExpr(
            f"'{report.name}' AS report",
            "headers",
            f"array({', '.join(str(field.is_figure) for field in report.fields)}) AS is_figure",
            "posexplode(rows) AS (row_index, cells)",
        )

    return (
        union_all(map(read_report_rows, REPORTS))
        .selectExpr("*", "posexplode(cells) AS (place, cell)")
        .selectExpr(
            "report",
            "CAST(row_index + 1 AS bigint) AS line_no",
            "headers[place] AS header",
            "if(is_figure[place], NULL, cell) AS text_value",
            "if(is_figure[place], CAST(cell AS double), NULL) AS number_value",
        )
    )


def _report_path(folder: str, report: Report) -> str:
    return f"{folder}/report/{report.name}.json"


def _build_document(report: Report, report_df: DataFrame) -> DataFrame:
    """Build one row with ``headers`` and ``rows``. Cells are variants because JSON rows mix strings and numbers."""
    cells_sql = ", ".join(
        f"CAST(line.{field.name} AS variant)" for field in report.fields
    )
    return report_df.selectExpr("sort_array(collect_list(struct(*))) AS lines").select(
        lit(report.headers).alias("headers"),
        expr(f"transform(lines, line -> array({cells_sql})) AS rows"),
    )


def _write_document(df: DataFrame, path: str) -> None:
    """Write a single-row DataFrame as a JSON file at exactly ``path``, avoiding Spark's generated part file name."""
    spark = df.sparkSession
    temp_folder = new_temp_path(spark, "document")
    files.create_temp_folder(spark, temp_folder)
    df.coalesce(1).write.json(
        f"{temp_folder}/rows", ignoreNullFields=False, compression="none"
    )
    files.copy(
        spark, files.find_last_matching_path(spark, f"{temp_folder}/rows/part-*"), path
    )
