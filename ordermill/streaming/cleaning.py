"""Streaming jobs that clean raw orders and order items using the same rules as the batch pipeline."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from ordermill.operators.counting import ROW_COUNT_COL, sum_by_name
from ordermill.operators.joins import prune_dimension
from ordermill.quality import cleaning
from ordermill.schema import DEFAULT_AS_OF, ORDER_ITEMS, ORDERS, Table, to_ddl
from ordermill.session import run_in_parallel
from ordermill.sources.export_files import (
    MALFORMED_COL,
    MALFORMED_COLUMNS,
    malformed,
    read_records,
    drop_malformed,
)
from ordermill.sources.tables import (
    Tables,
    export_path,
    read_export,
    create_small_dataframe,
    write_with_metrics,
)
from ordermill.streaming.novelty import first_seen_in_batch, with_batch_time
from ordermill.streaming.runtime import StreamJob
from ordermill.streaming.tables import AppendTable, KeyedTable

# Possible outcomes for a deduplicated order item, as SQL predicates on the validated rows.
_OUTCOMES = {
    **{reason: f"reason = '{reason}'" for reason in cleaning.DROP_REASONS},
    "capped": "reason IS NULL AND discount_too_high",
    "kept": "reason IS NULL AND NOT discount_too_high",
}
_COUNT_COLUMNS = dict.fromkeys(("arrived_so_far", *_OUTCOMES), "bigint")

log = logging.getLogger(__name__)


class _RawStreamJob(StreamJob):
    """Streams a raw export table. Unparseable CSV records go to ``malformed``, with their count in ``copies``."""

    def __init__(self, spark: SparkSession, source: str, output: str):
        super().__init__(spark, source, output)
        self.malformed = AppendTable(
            spark, f"{output}/malformed", {**MALFORMED_COLUMNS, ROW_COUNT_COL: "bigint"}
        )

    def records(self, table: Table) -> DataFrame:
        path = export_path(self.spark, self.source, table)
        reader, pattern = self.follow(path)
        if path.endswith(".csv"):
            return read_records(reader, pattern, table)
        null_struct = lit(None).cast(f"struct<{to_ddl(MALFORMED_COLUMNS)}>")
        return (
            reader.schema(to_ddl(table.raw_columns))
            .load(pattern)
            .withColumn(MALFORMED_COL, null_struct)
        )

    def stage(
        self, batch_df: DataFrame, batch_id: int, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize a batch and quarantine malformed records. Return the other rows and metrics over all rows."""
        malformed_count = F.sum(when(isnotnull(MALFORMED_COL), col(ROW_COUNT_COL)))
        staged_df, metrics = write_with_metrics(
            batch_df,
            f"{self.output}/staging/new",
            refused=malformed_count,
            **aggregates,
        )
        if metrics["refused"]:
            self.malformed.add(malformed(staged_df, ROW_COUNT_COL), batch_id)
            log.warning(
                "%d malformed records were set aside in %s/malformed.",
                metrics["refused"],
                self.output,
            )
        return drop_malformed(staged_df), {name: metrics[name] for name in aggregates}


class CleanOrders(_RawStreamJob):
    """Deduplicates, cleans and appends raw orders to ``orders``. Duplicates are dropped however late they arrive."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        as_of: datetime = DEFAULT_AS_OF,
    ):
        super().__init__(spark, source, output)
        self.as_of = as_of
        self.orders = AppendTable(spark, f"{output}/orders", ORDERS.cleaned_columns)

    def changes(self) -> DataFrame:
        raw_df = self.records(ORDERS)
        grouped = with_batch_time(raw_df).groupBy(*raw_df.columns)
        distinct_df = grouped.agg(
            count("*").alias(ROW_COUNT_COL), first_seen_in_batch().alias("is_new")
        )
        return cleaning.standardize_orders(distinct_df.filter("is_new"), self.as_of)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        orders, _ = self.stage(batch_df, batch_id)
        self.orders.add(orders, batch_id)

    def result(self) -> DataFrame:
        return self.orders.read()


class CleanOrderItems(_RawStreamJob):
    """Deduplicates raw order items, routes them to ``order_items`` or ``quarantine``, and counts the outcomes.

    Items are validated against the raw orders and products present in the source folder when the items arrive.
    """

    def __init__(self, spark: SparkSession, source: str, output: str):
        super().__init__(spark, source, output)
        self.order_items = AppendTable(
            spark, f"{output}/order_items", ORDER_ITEMS.cleaned_columns
        )
        self.quarantine = AppendTable(
            spark,
            f"{output}/quarantine",
            {**ORDER_ITEMS.raw_columns, "reason": "string"},
        )
        self.counts = KeyedTable(spark, f"{output}/counts", _COUNT_COLUMNS, _sum_counts)

    def changes(self) -> DataFrame:
        """Return previously unseen order items, plus one ``is_tally`` row with the cumulative input row count."""
        raw_df = self.records(ORDER_ITEMS)
        return (
            with_batch_time(raw_df)
            .groupingSets([raw_df.columns, []], *raw_df.columns)
            .agg(
                expr("grouping_id() > 0 AS is_tally"),
                count("*").alias(ROW_COUNT_COL),
                count_if(isnull(MALFORMED_COL)).alias("arrived"),
                first_seen_in_batch().alias("is_new"),
            )
            .filter("is_new OR is_tally")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        staged_df, input_metrics = self.stage(
            batch_df, batch_id, arrived_so_far=expr("max(if(is_tally, arrived, 0))")
        )
        items = staged_df.filter("NOT is_tally").select(*ORDER_ITEMS.raw_columns)
        raw_tables = read_export(
            batch_df.sparkSession, self.source, f"{self.output}/staging"
        )
        parents = {
            parent.name: prune_dimension(raw_tables[parent], items, parent.key)
            for parent in ORDER_ITEMS.parents
        }
        validated_df, outcome_counts = write_with_metrics(
            cleaning.validate_order_items(
                items, Tables.of(order_items=items, **parents)
            ),
            f"{self.output}/staging/judged",
            **{
                outcome: expr(f"count_if({condition})")
                for outcome, condition in _OUTCOMES.items()
            },
        )

        counts = create_small_dataframe(
            self.spark,
            [[*input_metrics.values(), *outcome_counts.values()]],
            to_ddl(_COUNT_COLUMNS),
        )
        run_in_parallel(
            self.spark,
            lambda: self.order_items.add(
                cleaning.get_valid_order_items(validated_df), batch_id
            ),
            lambda: self.quarantine.add(
                cleaning.get_rejected_order_items(validated_df), batch_id
            ),
            lambda: self.counts.update(counts, batch_id),
        )

    def result(self) -> DataFrame:
        """Return the cumulative ``row_count`` per ``outcome``, including zeros. Counts sum to all items received."""
        duplicate_count = expr(" - ".join(_COUNT_COLUMNS))
        count_exprs = {
            "duplicate": duplicate_count,
            **{outcome: col(outcome) for outcome in _OUTCOMES},
        }
        return sum_by_name(self.counts.read(), count_exprs).toDF("outcome", "row_count")


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.agg(
        F.max("arrived_so_far").alias("arrived_so_far"),
        *(F.sum(name).alias(name) for name in _OUTCOMES),
    )
