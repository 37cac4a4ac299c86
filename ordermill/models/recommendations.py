"""Recommend products that a customer has not purchased yet.

Products are grouped by subcategory (the ``shelf`` column). A customer's next purchase is modelled in two steps: they
choose a group, usually one they have purchased from, and then a product in proportion to its popularity in that group.

All customers therefore share the same ranking within a group, so a customer's top ten are among the top ten unpurchased
products in each group they have purchased from and in the global ranking. Only those candidates are scored, which gives
the same result as scoring the whole catalogue for every customer.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from ordermill.baskets.contents import select_purchases
from ordermill.functions import dates
from ordermill.models.outlook import DEFAULT_CUTOFF
from ordermill.operators import windows
from ordermill.operators.joins import join_dimension
from ordermill.operators.materialize import materialize, materialize_with_metrics
from ordermill.warehouse import facts
from ordermill.warehouse.tables import Warehouse

NUM_RECOMMENDATIONS = 10

# A customer's group preferences are smoothed towards global popularity by a prior worth this many purchases.
PRIOR_PURCHASES = 1.0

# Sentinel id for the group of all products. Real group ids are non-negative hashes.
_GLOBAL_GROUP = -1

# A reseller may have purchased most of a group, so their rank range is split across tasks in chunks of this size.
PLACES_PER_RUN = 100_000

# Most customers need no ranks beyond this, and this many products per group can usually be broadcast.
TOP_RANK_LIMIT = 100

# Target number of candidates ranked per task, regardless of data size.
CANDIDATES_PER_TASK = 1_000_000


def recommend_products(
    warehouse: Warehouse,
    cutoff: date = DEFAULT_CUTOFF,
    count: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return the top unpurchased products for each customer, ranked by ``rank_no``.

    Only customers who purchased a listed product before the cutoff are included.
    """
    purchases = _get_purchased_products(warehouse, cutoff)
    rankings = _rank_by_popularity(purchases, warehouse.products)
    group_purchases = join_dimension(
        purchases, rankings.select("product_id", "shelf"), "product_id"
    )
    group_counts, metrics = materialize_with_metrics(
        group_purchases.groupBy("customer_id", "shelf").agg(expr("count(*) AS owned")),
        places=expr(f"sum(owned + {count})"),
    )
    min_partitions = math.ceil((metrics.get("places") or 0) / CANDIDATES_PER_TASK)
    num_partitions = max(
        min_partitions, warehouse.spark.sparkContext.defaultParallelism
    )

    # Global candidates are scored without the customer's purchase counts. One from a group they purchased from is
    # either rescored in that group or outranked by ten others there, so its maximum score is correct where it matters.
    # Purchased products are unioned in with an infinite sentinel score so that they can be filtered out.
    candidates = _score_candidates(
        group_counts, rankings, count, num_partitions
    ).unionByName(purchases.withColumn("score", lit(math.inf)))
    unpurchased = (
        _salt_candidates(candidates, group_counts, purchases, count)
        .repartition(num_partitions, "customer_id", "part")
        .groupBy("customer_id", "part", "product_id")
        .agg(F.max("score").alias("score"))
        .filter(col("score") < math.inf)
    )
    top_per_salt = _select_top_n(
        unpurchased, ["customer_id", "part"], count
    ).repartition(num_partitions, "customer_id")
    return _select_top_n(top_per_salt, ["customer_id"], count).select(
        "customer_id", "rank_no", "product_id"
    )


def _get_purchased_products(warehouse: Warehouse, cutoff: date) -> DataFrame:
    orders = facts.dated_customer_orders(warehouse).filter(
        dates.to_calendar_date("order_date") < cutoff
    )
    purchases = join_dimension(
        select_purchases(warehouse.order_items),
        orders.select("order_id", "customer_id"),
        "order_id",
    )
    return materialize(purchases.select("customer_id", "product_id").distinct())


def _rank_by_popularity(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Rank purchased products by buyer count (``place``). Each gets two rows: one in its group and one globally."""
    group_id = shiftrightunsigned(xxhash64(coalesce("subcategory", "category")), 1)
    buyer_counts, metrics = materialize_with_metrics(
        purchases.groupBy("product_id")
        .agg(expr("count(*) AS buyers"))
        .join(products, "product_id")
        .select("product_id", "buyers", group_id.alias("shelf")),
        buyers=F.sum("buyers"),
    )
    group_totals = buyer_counts.groupBy("shelf").agg(
        expr("sum(buyers) AS shelf_buyers")
    )
    buyer_shares = join_dimension(buyer_counts, group_totals, "shelf").select(
        "product_id",
        "buyers",
        expr("buyers / shelf_buyers AS shelf_share"),
        (col("buyers") / lit(metrics["buyers"])).alias("shop_share"),
        expr(f"explode(array(shelf, {_GLOBAL_GROUP})) AS shelf"),
    )
    ranked = windows.with_window(
        materialize(buyer_shares),
        ["shelf"],
        ["-buyers", "product_id"],
        place=windows.row_number(),
    )
    return materialize(ranked.drop("buyers"))


def _score_candidates(
    group_counts: DataFrame, rankings: DataFrame, count: int, num_partitions: int
) -> DataFrame:
    """Score enough top-ranked products in each of a customer's groups to include ``count`` unpurchased ones."""
    base_cols = [
        "customer_id",
        "shelf",
        f"if(shelf = {_GLOBAL_GROUP}, 0, owned) AS visits",
    ]
    rank_limits = group_counts.withColumn("reach", col("owned") + count)
    head_ranks = rank_limits.repartition(
        num_partitions, "customer_id", "shelf"
    ).selectExpr(
        *base_cols, f"explode(sequence(1, least(reach, {TOP_RANK_LIMIT}))) AS place"
    )
    tail_ranks = (
        rank_limits.filter(col("reach") > TOP_RANK_LIMIT)
        .selectExpr(
            "*",
            f"explode(sequence({TOP_RANK_LIMIT + 1}, reach, {PLACES_PER_RUN})) AS first",
        )
        .repartition(num_partitions, "customer_id", "shelf", "first")
        .selectExpr(
            *base_cols,
            f"explode(sequence(first, least(first + {PLACES_PER_RUN - 1}, reach))) AS place",
        )
    )
    top_products = materialize(rankings.filter(col("place") <= TOP_RANK_LIMIT))
    candidates = join_dimension(
        head_ranks, top_products, ["shelf", "place"]
    ).unionByName(join_dimension(tail_ranks, rankings, ["shelf", "place"]))
    score = f"visits * shelf_share + {PRIOR_PURCHASES}D * shop_share"
    return candidates.selectExpr("customer_id", "product_id", f"{score} AS score")


def _salt_candidates(
    candidates: DataFrame, group_counts: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    """Salt resellers' candidates by product. All other customers get a single salt value (``part``)."""
    # Each purchase contributes its own row, one rank in each of two groups, and at most ``count`` more for a new group.
    num_salts_expr = f"ceil(owned * {count + 3} / {PLACES_PER_RUN}) AS parts"
    resellers = (
        group_counts.filter(col("shelf") == _GLOBAL_GROUP)
        .selectExpr("customer_id", num_salts_expr)
        .filter("parts > 1")
    )
    joined_df = join_dimension(
        candidates, materialize(resellers), "customer_id", "left", skew_of=purchases
    )
    return joined_df.selectExpr(
        "* EXCEPT (parts)", "pmod(hash(product_id), coalesce(parts, 1)) AS part"
    )


def _select_top_n(
    scored_df: DataFrame, partition_cols: list[str], count: int
) -> DataFrame:
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        desc("score"), "product_id"
    )
    return scored_df.withColumn("rank_no", row_number().over(rank_window)).filter(
        col("rank_no") <= count
    )
