"""Definitions of the eight business reports: source analysis, column headers and sort order."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from ordermill.analyses import aggregations, cohorts, segmentation
from ordermill.analyses.catalog import Analysis
from ordermill.operators import windows
from ordermill.operators.materialize import materialize
from ordermill.operators.slicing import descending
from ordermill.warehouse.tables import Warehouse


class Field(NamedTuple):
    name: str
    data_type: str
    header: str

    @property
    def is_figure(self) -> bool:
        """Whether the field is a numeric metric rather than a string or an ID."""
        return self.data_type != "string" and not self.name.endswith("_id")


@dataclass(frozen=True)
class Report(Analysis):
    """A report definition. ``label`` is a SQL expression identifying each row; ``figure`` names the primary metric.

    Most reports are small: a top-N list, or one row per month or segment. Reports with an unbounded row count also
    specify their sort order in ``sort_terms``, so rows can be numbered without moving them to a single partition.
    """

    fields: tuple[Field, ...]
    label: str
    figure: str
    sort_terms: tuple[str, ...] = ()

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    def lines(self, warehouse: Warehouse) -> DataFrame:
        """Build the report and number its rows in a ``line_no`` column."""
        df = self.build(warehouse)
        if self.sort_terms:
            numbered_df = windows.with_window(
                materialize(df), [], self.sort_terms, line_no=windows.row_number()
            )
        else:
            numbered_df = df.withColumn(
                "line_no", row_number().over(Window.orderBy(*self.sort_columns()))
            )
        return numbered_df.select(
            col("line_no").cast("bigint"), *(field.name for field in self.fields)
        )


REPORTS = (
    Report(
        name="revenue",
        build=aggregations.monthly_revenue,
        reading_order="year_month",
        fields=(
            Field("year_month", "string", "Month"),
            Field("revenue", "double", "Revenue"),
        ),
        label="year_month",
        figure="revenue",
    ),
    Report(
        name="top_customers",
        build=aggregations.top_customers,
        reading_order="-revenue customer_id",
        fields=(
            Field("customer_id", "bigint", "Customer ID"),
            Field("customer_name", "string", "Name"),
            Field("revenue", "double", "Revenue"),
        ),
        label="customer_id",
        figure="revenue",
    ),
    Report(
        name="top_products",
        build=partial(aggregations.top_products_by_revenue, count=10),
        reading_order="-revenue product_id",
        fields=(
            Field("product_id", "bigint", "Product ID"),
            Field("product_name", "string", "Name"),
            Field("revenue", "double", "Revenue"),
            Field("units_sold", "double", "Units Sold"),
        ),
        label="product_id",
        figure="revenue",
    ),
    Report(
        name="aov",
        build=aggregations.order_value_summary,
        reading_order="total_orders",
        fields=(
            Field("average_order_value", "double", "Avg Order Value"),
            Field("min_order_value", "double", "Min"),
            Field("max_order_value", "double", "Max"),
            Field("total_orders", "bigint", "Total Orders"),
        ),
        label="'all'",
        figure="average_order_value",
    ),
    Report(
        name="segments",
        build=segmentation.frequency_summary,
        reading_order="-customer_count frequency_segment",
        fields=(
            Field("frequency_segment", "string", "Segment"),
            Field("customer_count", "bigint", "Customer Count"),
        ),
        label="frequency_segment",
        figure="customer_count",
    ),
    Report(
        name="rfm",
        build=segmentation.rfm_summary,
        reading_order="-customer_count rfm_segment",
        fields=(
            Field("rfm_segment", "string", "RFM Segment"),
            Field("customer_count", "bigint", "Customer Count"),
            Field("avg_monetary", "double", "Avg Monetary"),
        ),
        label="rfm_segment",
        figure="customer_count",
    ),
    Report(
        name="retention",
        build=cohorts.retention,
        reading_order="cohort_month month_index",
        fields=(
            Field("cohort_month", "string", "Cohort Month"),
            Field("month_index", "int", "Month Index"),
            Field("active_customers", "bigint", "Active"),
            Field("cohort_size", "bigint", "Cohort Size"),
            Field("retention_rate_percent", "double", "Retention %"),
        ),
        label="concat(cohort_month, '/', month_index)",
        figure="retention_rate_percent",
    ),
    Report(
        name="category",
        build=aggregations.category_revenue,
        reading_order="-total_revenue category",
        fields=(
            Field("category", "string", "Category"),
            Field("total_revenue", "double", "Revenue"),
        ),
        label="category",
        figure="total_revenue",
        sort_terms=(*descending("total_revenue"), "category"),
    ),
)

REPORT_NAMES = tuple(report.name for report in REPORTS)


def select_reports(name: str) -> list[Report]:
    """Return the report with the given name, or every report for ``all``."""
    selected = [report for report in REPORTS if name in ("all", report.name)]
    if not selected:
        raise ValueError(
            f"There is no report {name!r}. Choose all or one of: {', '.join(REPORT_NAMES)}."
        )
    return selected
