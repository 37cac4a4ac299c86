"""PageRank on the product co-purchase graph, where an edge's weight is the number of baskets two products share.

The edges are never materialized. A basket's contribution to a product is the basket sum minus the product's own value,
so each iteration costs two aggregations over the basket items, even for a basket that holds the whole catalogue.

Baskets are bucketed by their least frequent product. Each iteration sends a product's value once to every bucket
that contains it and gets one partial sum back, so the basket items are not reshuffled.

The unknown ``x`` is a product's score divided by its ``pair_weight``. The graph is undirected, which makes the
linear system for ``x`` symmetric and positive definite. The conjugate gradient method solves it in about ten
iterations, whereas power iteration can take fifty.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from ordermill.baskets.contents import select_purchases
from ordermill.operators.counting import union_all
from ordermill.operators.joins import join_dimension, repeated_lookup
from ordermill.operators.materialize import (
    materialize,
    materialize_with_metrics,
    release,
)

DAMPING = 0.85
RELATIVE_ERROR = 0.001
MAX_ITERATIONS = 200

# A basket with more products than this is never collected into a single row.
MAX_GATHERED_BASKET = 10_000
MIN_GROUPS = 128
ITEMS_PER_GROUP = 500_000
# Baskets with the same least frequent product are salted into batches of at most roughly this many items.
ITEMS_PER_BATCH = 20_000

# Maps each product's ``direction`` to partial sums (``sent``) that add up, per product, to the sum over its baskets.
BasketSums = Callable[[DataFrame], DataFrame]


def product_centrality(
    lines: DataFrame, damping: float = DAMPING, error: float = RELATIVE_ERROR
) -> DataFrame:
    """Compute the PageRank ``score`` of every co-purchased product, to within a relative ``error``."""
    basket_items = _multi_product_baskets(lines)
    weights = basket_items.groupBy("product_id").agg(
        expr("sum(partners) AS pair_weight"),
        expr("count(*) AS baskets"),
        expr("max(partners) + 1 AS largest"),
    )
    products, graph_stats = materialize_with_metrics(
        weights,
        size=count("*"),
        weight=F.sum("pair_weight"),
        contents=F.sum("baskets"),
        largest=F.max("largest"),
    )
    if not graph_stats["size"]:
        return products.selectExpr("product_id", "pair_weight", "0D AS score")

    with ExitStack() as stack:
        is_small = col("partners") < MAX_GATHERED_BASKET
        aggregators = [
            stack.enter_context(
                _grouped_basket_sums(
                    basket_items.filter(is_small), products, graph_stats["contents"]
                )
            )
        ]
        if graph_stats["largest"] > MAX_GATHERED_BASKET:
            aggregators.append(
                stack.enter_context(
                    _rowwise_basket_sums(
                        basket_items.filter(~is_small).drop("partners")
                    )
                )
            )

        def apply_matrix(state: DataFrame) -> DataFrame:
            """Add ``effect``, the system matrix times ``direction``: the decrease in ``residual`` per unit step."""
            partial_sums = union_all(
                aggregate(state.select("product_id", "direction"))
                for aggregate in aggregators
            )
            product_sums = partial_sums.groupBy("product_id").agg(
                F.sum("sent").alias("got")
            )
            effect = expr(
                f"pair_weight * direction - {damping}D * (got - baskets * direction)"
            )
            return (
                state.join(product_sums, "product_id")
                .withColumn("effect", effect)
                .drop("got")
            )

        initial_guess = products.drop("largest").withColumn(
            "x", lit(1 / graph_stats["weight"])
        )
        solution = _solve_conjugate_gradient(
            initial_guess, apply_matrix, graph_stats["size"], damping, error
        )
    release(basket_items, products)
    return solution.selectExpr("product_id", "pair_weight", "x * pair_weight AS score")


def _multi_product_baskets(lines: DataFrame) -> DataFrame:
    """Return one row per product in each multi-product basket, with the count of other products as ``partners``."""
    contents = materialize(select_purchases(lines).distinct())
    partner_counts = (
        contents.groupBy("order_id")
        .agg(expr("count(*) - 1 AS partners"))
        .filter("partners > 0")
    )
    basket_items = materialize(join_dimension(contents, partner_counts, "order_id"))
    release(contents)
    return basket_items


@contextmanager
def _grouped_basket_sums(
    contents: DataFrame, products: DataFrame, rows: int
) -> Iterator[BasketSums]:
    """Yield an aggregator for baskets that fit in one row. The bucketed baskets stay cached until the context exits."""
    required_groups = math.ceil(rows / ITEMS_PER_GROUP)
    num_groups = max(required_groups, MIN_GROUPS)
    num_partitions = max(
        required_groups, contents.sparkSession.sparkContext.defaultParallelism
    )
    frequencies = products.selectExpr(
        "product_id",
        "baskets",
        f"ceil((pair_weight + baskets) / {ITEMS_PER_BATCH}) AS lots",
    )
    salt = "pmod(xxhash64(order_id), rarest.lots)"
    baskets = materialize(
        join_dimension(contents, frequencies, "product_id")
        .repartition(num_partitions, "order_id")
        .groupBy("order_id")
        .agg(
            expr("collect_list(product_id) AS held"),
            expr("min(struct(baskets, product_id, lots)) AS rarest"),
        )
        .selectExpr(
            f"int(pmod(xxhash64(rarest.product_id, {salt}), {num_groups})) AS home",
            "held",
        )
    )
    product_groups = (
        baskets.selectExpr("explode(held) AS product_id", "home")
        .distinct()
        .repartition(num_partitions, "product_id")
    )
    routes = materialize(
        product_groups.groupBy("product_id").agg(expr("collect_list(home) AS homes"))
    )
    cached_baskets = (
        baskets.repartition(num_partitions, "home")
        .sortWithinPartitions("home")
        .persist()
    )

    # A nested function is pickled by value, so the library need not be installed on the executors.
    def sum_group(group: pa.Table, values: pa.Table) -> pa.Table:
        product_lists = group["held"].combine_chunks()
        product_ids = values["product_id"].combine_chunks()
        basket_indices = product_lists.value_parent_indices().to_numpy()
        product_indices = pc.index_in(product_lists.flatten(), product_ids).to_numpy()
        basket_sums = np.bincount(
            basket_indices, values["direction"].to_numpy()[product_indices]
        )
        return pa.table(
            {
                "product_id": product_ids,
                "sent": np.bincount(
                    product_indices, basket_sums[basket_indices], len(product_ids)
                ),
            }
        )

    def compute_partial_sums(directions: DataFrame) -> DataFrame:
        messages = directions.join(routes, "product_id").selectExpr(
            "explode(homes) AS home", "product_id", "direction"
        )
        cogrouped = cached_baskets.groupBy("home").cogroup(
            messages.repartition(num_partitions, "home").groupBy("home")
        )
        return cogrouped.applyInArrow(
            sum_group, messages.selectExpr("product_id", "direction AS sent").schema
        )

    try:
        yield compute_partial_sums
    finally:
        cached_baskets.unpersist()
        release(baskets, routes)


@contextmanager
def _rowwise_basket_sums(contents: DataFrame) -> Iterator[BasketSums]:
    """Yield a join-based aggregator that handles baskets of any size."""
    with repeated_lookup(contents, "product_id") as lookup_by_product, repeated_lookup(
        contents, "order_id"
    ) as lookup_by_basket:

        def compute_partial_sums(directions: DataFrame) -> DataFrame:
            basket_sums = (
                lookup_by_product(directions)
                .groupBy("order_id")
                .agg(F.sum("direction").alias("sent"))
            )
            return lookup_by_basket(basket_sums).select("product_id", "sent")

        yield compute_partial_sums


def _solve_conjugate_gradient(
    initial_guess: DataFrame,
    apply_matrix: Callable[[DataFrame], DataFrame],
    size: int,
    damping: float,
    error: float,
) -> DataFrame:
    """Iterate from a uniform initial ``x`` until every ``x`` is provably within the relative ``error``."""
    base_score = (1 - damping) / size
    residual = base_score - (1 - damping) * expr("x * pair_weight")
    state = initial_guess.withColumns(
        {"residual": residual, "direction": residual / col("pair_weight")}
    )
    lower_bound, previous_state = 0.0, initial_guess
    for _ in range(MAX_ITERATIONS):
        # If no true x is below the lower bound, the relative error is at most twice the maximum scaled residual. This
        # holds because the inverse matrix is non-negative and maps the denominator's two terms to x and to the bound.
        scaled_residual = F.abs("residual") / (
            base_score + (1 - damping) * lower_bound * col("pair_weight")
        )
        state, metrics = materialize_with_metrics(
            apply_matrix(state),
            excess=F.max(scaled_residual),
            lowest=F.min("x"),
            residual=expr("sum(residual * residual / pair_weight)"),
            curvature=expr("sum(direction * effect)"),
            effect=expr("sum(effect * effect / pair_weight)"),
        )
        release(previous_state)
        error_bound = 2 * metrics["excess"]
        if error_bound <= error:
            return state
        lower_bound = max(lower_bound, metrics["lowest"] / (1 + error_bound))
        previous_state = state
        state = _conjugate_gradient_step(state, metrics)
    raise RuntimeError(
        f"The scores did not come within {error} in {MAX_ITERATIONS} steps."
    )


def _conjugate_gradient_step(state: DataFrame, metrics: dict[str, float]) -> DataFrame:
    """Run one conjugate gradient step. The next residual norm is derived from ``metrics``, which saves a pass."""
    step_size = metrics["residual"] / metrics["curvature"]
    momentum = max(step_size**2 * metrics["effect"] / metrics["residual"] - 1, 0.0)
    updated_state = state.withColumns(
        {
            "x": col("x") + step_size * col("direction"),
            "residual": col("residual") - step_size * col("effect"),
        }
    )
    direction = expr("residual / pair_weight") + momentum * col("direction")
    return updated_state.withColumn("direction", direction).drop("effect")
