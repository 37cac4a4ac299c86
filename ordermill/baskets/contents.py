"""A basket representation that scales to orders of any size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from ordermill.functions import money
from ordermill.operators.joins import join_dimension
from ordermill.operators.materialize import materialize
from ordermill.session import map_in_parallel
from ordermill.sources.tables import attach_observation

# An order with more purchases than this is never collected into a single row.
MAX_SMALL_BASKET_SIZE = 64


@dataclass(frozen=True)
class Baskets:
    """Baskets split by size. ``small`` has one row per basket with its sorted ``products``.

    ``large`` has one row per ``order_id`` and ``product_id``, with the order's number of ``lines``. It is None if
    all baskets are small.
    """

    small: DataFrame
    large: DataFrame | None

    def product_counts(self) -> DataFrame:
        """Count the ``baskets`` that contain each product."""
        basket_items = self.small.selectExpr("explode(products) AS product_id")
        if self.large is not None:
            basket_items = basket_items.union(self.large.select("product_id"))
        return basket_items.groupBy("product_id").agg(expr("count(*) AS baskets"))


@dataclass(frozen=True)
class BasketStats:
    """The total basket count and the large orders. ``large_orders`` is None if no order is large."""

    basket_count: int
    large_orders: DataFrame | None


def select_purchases(lines: DataFrame) -> DataFrame:
    """Select the ``order_id`` and ``product_id`` of every purchase."""
    return lines.filter(money.is_purchase()).select("order_id", "product_id")


def compute_basket_stats(
    purchases: DataFrame, max_small: int = MAX_SMALL_BASKET_SIZE
) -> BasketStats:
    """Count the baskets and find the large ones, in one pass over the order ids."""
    is_large = col("lines") > max_small
    order_sizes = purchases.groupBy("order_id").agg(expr("count(*) AS lines"))
    order_sizes, observation = attach_observation(
        order_sizes, {"baskets": count("*"), "large": count_if(is_large)}
    )
    large_orders = materialize(order_sizes.filter(is_large))
    return BasketStats(
        observation.get["baskets"], large_orders if observation.get["large"] else None
    )


def filter_frequent_products(purchases: DataFrame, min_count: int) -> DataFrame:
    """Keep only purchases of products that were bought at least ``min_count`` times."""
    frequent_products = (
        purchases.groupBy("product_id")
        .count()
        .filter(col("count") >= min_count)
        .drop("count")
    )
    return join_dimension(purchases, materialize(frequent_products), "product_id")


def gather(purchases: DataFrame, stats: BasketStats) -> Baskets:
    """Build and materialize baskets from the purchases that ``stats`` was computed on, or a subset of them."""

    def collect_products(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("order_id")
            .agg(expr("sort_array(collect_set(product_id)) AS products"))
            .drop("order_id")
        )

    if stats.large_orders is None:
        return Baskets(materialize(collect_products(purchases)), None)
    with_order_size = join_dimension(purchases, stats.large_orders, "order_id", "left")
    splits = (
        collect_products(with_order_size.filter("lines IS NULL")),
        with_order_size.filter("lines IS NOT NULL").distinct(),
    )
    return Baskets(*map_in_parallel(purchases.sparkSession, materialize, splits))
