"""Incremental batch loads: merge each delivery into a persistent warehouse and republish the reports."""

from datetime import datetime

from pyspark.sql import DataFrame

from ordermill.reports.publishing import publish_reports, build_report_digest
from ordermill.schema import CUSTOMERS, DEFAULT_AS_OF, TABLES
from ordermill.session import run_in_parallel
from ordermill.sources.csv import read_csv, write_csv
from ordermill.sources.tables import read_export, read_parquet, write_parquet
from ordermill.warehouse import history
from ordermill.warehouse.merging import compute_fingerprint, stage_export
from ordermill.warehouse.monthly_revenue import (
    merging_with_revenue,
    read_with_totals,
    create_revenue_merge_target,
)
from ordermill.warehouse.tables import Warehouse


class IncrementalLoader:
    """A warehouse in ``output`` that starts as a copy of the ``seed``, with its monthly revenue and customer history.

    All three change together, so a stop leaves them as they were before the delivery or after it. Applying the
    latest delivery again only saves its reports once more.
    """

    def __init__(self, output: str, seed: Warehouse):
        self._spark = seed.spark
        self._output = output
        self._standing = create_revenue_merge_target(f"{output}/warehouse", seed)

    def apply_export(self, folder: str, as_of: datetime = DEFAULT_AS_OF) -> int:
        """Clean a raw export, quarantine rejected rows under ``staging``, and :meth:`apply` the accepted rows."""
        staging_path = f"{self._output}/staging"
        return self.apply(
            stage_export(
                read_export(self._spark, folder, staging_path), staging_path, as_of
            ),
            as_of,
        )

    def apply(
        self, accepted: Warehouse, as_of: datetime = DEFAULT_AS_OF, name: str = "export"
    ) -> int:
        """Merge rows that satisfy the constraints, publish the reports, and return the 1-based delivery number.

        The merge is skipped if the delivery has the same name and rows as the latest one.
        """
        snapshot = self._standing.snapshot()
        delivery_id = f"{name} of {compute_fingerprint(accepted)}"
        if not snapshot or snapshot.note != delivery_id:
            with merging_with_revenue(
                self._standing, accepted, TABLES, delivery_id
            ) as merge:
                incoming_ids = merge.arrivals[CUSTOMERS].ids.named
                versions_df = history.apply_customer_changes(
                    self.customer_versions(), accepted.customers, as_of, incoming_ids
                )
                write_parquet(versions_df, f"{merge.path}/versions")

        delivery_no = self._standing.snapshot().version + 1
        folder = self.reports_folder(delivery_no)
        version_counts_df = self.customer_versions().groupBy("version_no").count()
        run_in_parallel(
            self._spark,
            lambda: publish_reports(read_with_totals(self._standing), folder),
            lambda: write_csv(version_counts_df, f"{folder}/versions"),
        )
        return delivery_no

    def customer_versions(self) -> DataFrame:
        if snapshot := self._standing.snapshot():
            return read_parquet(
                self._spark, f"{snapshot.path}/versions", history.VERSION_COLUMNS
            )
        return history.create_initial_versions(self._standing.read().customers)

    def reports_folder(self, delivery_no: int) -> str:
        return f"{self._output}/reports/delivery-{delivery_no}"

    def digest(self, delivery_no: int) -> DataFrame:
        """Return the label and main metric of each report row for a delivery, plus the customer count per version."""
        folder = self.reports_folder(delivery_no)
        version_counts_df = read_csv(
            self._spark, f"{folder}/versions", "version_no bigint, count double"
        )
        version_digest_df = version_counts_df.selectExpr(
            "'versions'", "version_no", "string(version_no)", "count"
        )
        return (
            build_report_digest(self._spark, folder)
            .union(version_digest_df)
            .selectExpr(f"{delivery_no} AS delivery_no", "*")
        )
