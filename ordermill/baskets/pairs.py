"""Exact counts of frequently co-purchased product pairs.

Generating pairs from a small basket is cheap. A huge one would yield billions, nearly all below the minimum support.
But a pair that shares five baskets also shares one that is not among the four largest of either product. So each
product's largest baskets are *deferred*: they generate no candidates and only verify candidates found elsewhere.
This is the prefix filter of set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006).

For the remaining large-basket rows, a bitmap of each product's baskets prunes most infrequent pairs before they are
counted or shuffled (Sandes, Teodoro and Melo, 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ordermill.baskets.contents import (
    MAX_SMALL_BASKET_SIZE,
    Baskets,
    gather,
    filter_frequent_products,
    select_purchases,
    compute_basket_stats,
)
from ordermill.operators import windows
from ordermill.operators.joins import join_dimension
from ordermill.operators.materialize import materialize
from ordermill.session import map_in_parallel, get_shuffle_partitions, run_in_parallel

MIN_PAIR_SUPPORT = 5

# Above this threshold, the number of deferred baskets is limited to half the minimum support. Each candidate is then
# generated about as often as it is looked up, so verification never costs more than candidate generation.
DEFERRAL_THRESHOLD = 16

# The non-deferred rows of a large basket are self-joined in tiles of about this many products per side.
TILE_SIDE = 512

PAIR_COLUMNS = ("product_a", "product_b")

_BITMAP_COLUMNS = [f"word_{index}" for index in range(4)]


def product_pairs(
    lines: DataFrame,
    min_baskets: int = MIN_PAIR_SUPPORT,
    max_small: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return the pairs that share at least ``min_baskets`` baskets, with confidence in both directions and lift."""
    purchases = select_purchases(lines)
    stats, frequent_purchases = run_in_parallel(
        lines.sparkSession,
        lambda: compute_basket_stats(purchases, max_small),
        lambda: filter_frequent_products(purchases, min_baskets),
    )
    return find_frequent_pairs(
        gather(frequent_purchases, stats), min_baskets
    ).selectExpr(
        *PAIR_COLUMNS,
        "pair_count",
        "pair_count / baskets_a AS confidence_ab",
        "pair_count / baskets_b AS confidence_ba",
        f"double(pair_count) * {stats.basket_count} / (double(baskets_a) * baskets_b) AS lift",
    )


def find_frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return pairs ``product_a < product_b`` with ``pair_count >= min_baskets``, and each product's basket count."""
    small_basket_pairs = baskets.small.selectExpr(
        "products", "posexplode(products) AS (place, product_a)"
    ).selectExpr(
        "product_a", "explode(slice(products, place + 2, size(products))) AS product_b"
    )
    pair_counts = (
        _count_pairs(small_basket_pairs)
        if baskets.large is None
        else _count_pairs_with_large_baskets(small_basket_pairs, baskets, min_baskets)
    )
    return _join_both_products(
        materialize(pair_counts.filter(col("pair_count") >= min_baskets)),
        baskets.product_counts(),
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_COLUMNS).agg(expr("count(*) AS pair_count"))


def _count_pairs_with_large_baskets(
    small_basket_pairs: DataFrame, baskets: Baskets, min_baskets: int
) -> DataFrame:
    """Return exact counts, across small and large baskets, for all pairs that can reach ``min_baskets``."""
    large = baskets.large
    max_deferred = min(min_baskets - 1, max(DEFERRAL_THRESHOLD, min_baskets // 2))
    largest_first = ["-lines", "order_id"]
    ranked = windows.with_window(
        large, ["product_id"], largest_first, place=windows.row_number()
    )
    ranked, sketches = map_in_parallel(
        large.sparkSession, materialize, (ranked, _build_product_sketches(baskets))
    )
    deferred = ranked.filter(col("place") <= max_deferred)
    non_deferred = ranked.filter(col("place") > max_deferred)
    partial_counts = _count_pairs(
        small_basket_pairs.union(
            _pair_up(join_dimension(non_deferred, sketches, "product_id"), min_baskets)
        )
    )
    deferred_stats = deferred.groupBy("product_id").agg(
        expr("count(*) AS deferred"),
        expr(f"max(struct({', '.join(largest_first)})) AS reach"),
    )
    candidates, deferred_stats = map_in_parallel(
        large.sparkSession,
        materialize,
        (
            partial_counts.filter(col("pair_count") >= min_baskets - max_deferred),
            deferred_stats,
        ),
    )

    # All products rank baskets in the same order, so the one with the later cutoff deferred every uncounted basket.
    viable_candidates = (
        _join_both_products(candidates, deferred_stats)
        .filter(f"pair_count + least(deferred_a, deferred_b) >= {min_baskets}")
        .selectExpr(
            *PAIR_COLUMNS, "if(reach_a >= reach_b, product_a, product_b) AS product_id"
        )
    )
    probes = join_dimension(
        viable_candidates, deferred.select("product_id", "order_id"), "product_id"
    ).selectExpr(
        *PAIR_COLUMNS,
        "order_id",
        "if(product_id = product_a, product_b, product_a) AS product_id",
    )
    matches = join_dimension(probes, large, ["order_id", "product_id"]).selectExpr(
        *PAIR_COLUMNS, "1L AS pair_count"
    )
    return (
        candidates.union(matches)
        .groupBy(*PAIR_COLUMNS)
        .agg(expr("sum(pair_count) AS pair_count"))
    )


def _build_product_sketches(baskets: Baskets) -> DataFrame:
    """Build a sketch (``outline``) of each product in a large basket: its small and large basket counts and a bitmap.

    A bit is set if an odd number of the product's large baskets hash to it.
    """
    bits = baskets.large.selectExpr(
        "product_id",
        f"int(pmod(xxhash64(order_id), {64 * len(_BITMAP_COLUMNS)})) AS bit",
    )
    words = (
        expr(f"bit_xor(if(bit div 64 = {index}, 1L << (bit % 64), 0)) AS {word}")
        for index, word in enumerate(_BITMAP_COLUMNS)
    )
    return (
        bits.groupBy("product_id")
        .agg(expr("count(*) AS large"), *words)
        .join(baskets.product_counts(), "product_id")
        .selectExpr(
            "product_id",
            f"struct(baskets - large AS small, large, {', '.join(_BITMAP_COLUMNS)}) AS outline",
        )
    )


def _pair_up(large: DataFrame, min_baskets: int) -> DataFrame:
    """Self-join large-basket rows into pairs, pruning those whose sketches rule out ``min_baskets`` shared baskets.

    Each tile of a basket can run in a separate task.
    """
    join_keys = ["order_id", "strip_a", "strip_b"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return large.selectExpr(
            "order_id",
            f"product_id AS product_{side}",
            f"outline AS {side}",
            f"pmod(xxhash64(product_id), lines div {TILE_SIDE} + 1) AS strip_{side}",
            f"explode(sequence(0, lines div {TILE_SIDE})) AS strip_{other_side}",
        ).repartition(get_shuffle_partitions(large.sparkSession), *join_keys)

    # Each bit in which the bitmaps differ implies a basket that contains only one of the two products.
    hamming_distance = " + ".join(
        f"bit_count(a.{word} ^ b.{word})" for word in _BITMAP_COLUMNS
    )
    support_upper_bound = (
        f"least(a.small, b.small) + (a.large + b.large - ({hamming_distance})) div 2"
    )
    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), join_keys
    )
    return pairs.filter(
        f"product_a < product_b AND {support_upper_bound} >= {min_baskets}"
    ).select(*PAIR_COLUMNS)


def _join_both_products(pairs: DataFrame, product_stats: DataFrame) -> DataFrame:
    """Join materialized pairs to a per-product table once per side, suffixing its columns with ``_a`` and ``_b``."""
    joined = pairs
    for side in "ab":
        renames = {
            column: f"{column.removesuffix('_id')}_{side}"
            for column in product_stats.columns
        }
        joined = join_dimension(
            joined,
            product_stats.withColumnsRenamed(renames),
            f"product_{side}",
            skew_of=pairs,
        )
    return joined
