"""Frequent itemset mining with the level-wise Apriori algorithm (Agrawal and Srikant, 1994).

Each task holds only a few baskets and its partition of the support counts in memory. FP-growth, by contrast, builds
a tree in a single task from all baskets containing a product, so its memory use grows with the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from ordermill.baskets.contents import (
    MAX_SMALL_BASKET_SIZE,
    Baskets,
    gather,
    filter_frequent_products,
    select_purchases,
    compute_basket_stats,
)
from ordermill.baskets.pairs import MIN_PAIR_SUPPORT, find_frequent_pairs
from ordermill.operators.counting import (
    ROW_COUNT_COL,
    deduplicate_with_counts,
    union_all,
)
from ordermill.operators.joins import join_dimension, repeated_lookup
from ordermill.operators.materialize import (
    materialize,
    materialize_with_metrics,
    release,
)

# An itemset is frequent if its support is at least 1 / INVERSE_MIN_SUPPORT.
INVERSE_MIN_SUPPORT = 5_000


def find_frequent_itemsets(
    order_lines: DataFrame,
    one_in: int = INVERSE_MIN_SUPPORT,
    min_baskets: int = MIN_PAIR_SUPPORT,
    max_small: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return itemsets of two or more products with support >= ``1 / one_in`` and basket count >= ``min_baskets``."""
    purchases = select_purchases(order_lines)
    basket_stats = compute_basket_stats(purchases, max_small)
    min_support_count = max(min_baskets, -(-basket_stats.basket_count // one_in))

    baskets = gather(
        filter_frequent_products(purchases, min_support_count), basket_stats
    )
    members_expr = "if(baskets_a <= baskets_b, array(product_a, product_b), array(product_b, product_a))"
    pairs = find_frequent_pairs(baskets, min_support_count).selectExpr(
        f"{members_expr} AS members", "pair_count AS basket_count"
    )

    return union_all(
        _grow_itemsets(materialize(pairs), baskets, min_support_count)
    ).selectExpr(
        "sort_array(members) AS product_ids",
        "size(members) AS set_size",
        "basket_count",
        f"basket_count / {basket_stats.basket_count} AS support",
    )


def _grow_itemsets(
    pairs: DataFrame, baskets: Baskets, min_support_count: int
) -> list[DataFrame]:
    """Return the frequent itemsets of each size, starting with pairs. ``members`` is sorted by ascending support.

    Each candidate is checked only against baskets containing its least frequent item, which avoids most lookups on
    popular products.
    """
    distinct_baskets = materialize(
        deduplicate_with_counts(baskets.small.filter("size(products) >= 3"))
    )
    levels = [pairs]
    with repeated_lookup(
        distinct_baskets.selectExpr("*", "explode(products) AS rarest"), "rarest"
    ) as join_candidates:
        while True:
            candidates, metrics = materialize_with_metrics(
                _generate_candidates(levels[-1], pairs), size=F.max(size("members"))
            )
            if metrics["size"] is None:
                break
            matches = (
                join_candidates(
                    candidates.selectExpr("members", "members[0] AS rarest")
                )
                .filter(
                    " AND ".join(
                        f"array_contains(products, members[{i}])"
                        for i in range(1, metrics["size"])
                    )
                )
                .select("members", ROW_COUNT_COL)
            )
            if baskets.large is not None:
                matches = matches.union(_match_large_baskets(candidates, baskets.large))
            support_counts = matches.groupBy("members").agg(
                F.sum(ROW_COUNT_COL).alias("basket_count")
            )
            levels.append(
                materialize(
                    support_counts.filter(col("basket_count") >= min_support_count)
                )
            )
            release(candidates)
    release(candidates, distinct_baskets)
    return levels


def _generate_candidates(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Extend each itemset with a more frequent item if replacing its last item with that one is also frequent."""
    extensions = pairs.selectExpr("members[0] AS last", "members[1] AS added")
    return (
        join_dimension(
            itemsets.selectExpr("members", "element_at(members, -1) AS last"),
            extensions,
            "last",
        )
        .selectExpr("array_append(members, added) AS members", "last")
        .withColumn("sibling", expr("array_remove(members, last)"))
        .join(itemsets.selectExpr("members AS sibling"), "sibling", "left_semi")
        .select("members")
    )


def _match_large_baskets(candidates: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Return one row per candidate and large basket containing it. Uses joins so the baskets can stay exploded."""
    basket_items = large_baskets.select("order_id", "product_id")
    return (
        join_dimension(
            basket_items,
            candidates.selectExpr("members", "members[0] AS product_id"),
            "product_id",
        )
        .selectExpr(
            "members",
            "order_id",
            "explode(slice(members, 2, size(members))) AS product_id",
        )
        .join(basket_items, ["order_id", "product_id"], "left_semi")
        .groupBy("members", "order_id")
        .count()
        .filter("count = size(members) - 1")
        .selectExpr("members", f"1L AS {ROW_COUNT_COL}")
    )
