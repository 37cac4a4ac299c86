"""Streaming jobs that update revenue, order totals and customer segments as warehouse rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ordermill.analyses import cohorts, segmentation
from ordermill.functions import dates, money
from ordermill.operators.joins import prune_dimension
from ordermill.schema import ORDER_ITEMS, ORDERS
from ordermill.streaming.runtime import StreamJob
from ordermill.streaming.tables import KeyedTable, newest, sum_by_key
from ordermill.warehouse import facts
from ordermill.warehouse.tables import Warehouse, read_warehouse


class DailyRevenue(StreamJob):
    """Aggregates revenue per day and category, joining incoming items to the source folder's orders and products.

    Exact sums are additive, so each batch stores only its own totals and the job needs no other state.
    """

    def __init__(self, spark: SparkSession, source: str, output: str):
        super().__init__(spark, source, output)
        columns = {
            "order_date": "date",
            "category": "string",
            "purchase_lines": "bigint",
            "revenue": money.MONEY_TYPE,
        }
        self.revenue = KeyedTable(
            spark,
            f"{output}/daily_revenue",
            columns,
            sum_by_key(["order_date", "category"]),
        )

    def changes(self) -> DataFrame:
        return (
            self.arrivals("dw_order_items", ORDER_ITEMS.columns)
            .filter(money.is_purchase())
            .drop("item_id")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        warehouse = read_warehouse(batch_df.sparkSession, self.source)
        parents = {
            parent.name: prune_dimension(warehouse[parent], batch_df, parent.key)
            for parent in ORDER_ITEMS.parents
        }
        totals = (
            facts.category_sales(Warehouse.of(order_items=batch_df, **parents))
            .groupBy(
                dates.to_calendar_date("order_date").alias("order_date"), "category"
            )
            .agg(
                expr("sum(purchase_lines) AS purchase_lines"),
                money.total("revenue").alias("revenue"),
            )
        )
        self.revenue.update(totals, batch_id)

    def result(self) -> DataFrame:
        return self.revenue.read().withColumn(
            "revenue", money.round_for_report("revenue")
        )


class OrderTotals(StreamJob):
    """Computes each order's value from streams of orders and order items that may arrive arbitrarily far apart.

    A stream-stream join without a time bound would keep every item in state indefinitely. Instead, both streams
    are unioned into one aggregation, whose state is a single row per order regardless of its item count.
    """

    def __init__(self, spark: SparkSession, source: str, output: str):
        super().__init__(spark, source, output)
        columns = {
            "order_id": "bigint",
            "customer_id": "bigint",
            "order_date": "timestamp_ntz",
            "purchase_lines": "bigint",
            "order_value": "double",
        }
        self.totals = KeyedTable(
            spark, f"{output}/order_totals", columns, newest("order_id")
        )

    def changes(self) -> DataFrame:
        orders = self.arrivals("dw_orders", ORDERS.columns).withColumn(
            "is_order", lit(True)
        )
        items = facts.purchases(self.arrivals("dw_order_items", ORDER_ITEMS.columns))
        return (
            orders.unionByName(
                items.withColumn("is_order", lit(False)), allowMissingColumns=True
            )
            .groupBy("order_id")
            .agg(
                expr("bool_or(is_order) AS has_arrived"),
                expr("max(customer_id) AS customer_id"),
                expr("max(order_date) AS order_date"),
                expr("count_if(NOT is_order) AS purchase_lines"),
                money.revenue_total(),
            )
            .filter("has_arrived AND purchase_lines > 0")
            .withColumn("order_value", money.round_for_report("revenue"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.update(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class CustomerSegments(StreamJob):
    """Tracks each customer's order count, frequency segment, cohort and last order date.

    A late-arriving order can move a customer to an earlier cohort.
    """

    def __init__(self, spark: SparkSession, source: str, output: str):
        super().__init__(spark, source, output)
        columns = {
            "customer_id": "bigint",
            "order_count": "bigint",
            "frequency_segment": "string",
            "cohort_month": "string",
            "last_order_date": "date",
        }
        self.customers = KeyedTable(
            spark, f"{output}/customer_segments", columns, newest("customer_id")
        )

    def changes(self) -> DataFrame:
        customers = facts.summarize_customers(
            self.arrivals("dw_orders", ORDERS.columns)
        )
        labels = {
            "frequency_segment": segmentation.frequency_segment(),
            "cohort_month": cohorts.cohort_month(),
        }
        return customers.withColumns(labels)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.customers.update(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.customers.read()
