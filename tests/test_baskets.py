"""Check market basket analyses against brute-force implementations."""

from collections import Counter
from itertools import combinations, permutations
from random import Random

import numpy as np
import pytest

from ordermill.baskets import centrality, pairs
from ordermill.baskets.bundles import find_frequent_itemsets
from ordermill.baskets.centrality import product_centrality
from ordermill.baskets.plain_sql import BASKET_CONTENTS
from ordermill.operators.materialize import materialize
from ordermill.sources.tables import create_small_dataframe
from ordermill.warehouse.tables import read_warehouse
from tests.support import (
    collect_counts,
    rows_of,
    run_sql,
    count_shuffled_rows,
    stages_run,
)


def create_order_lines(spark, baskets):
    """Build order lines from baskets, adding one duplicate product per basket and some invalid-quantity lines."""
    rows = [
        (order, product, 1.0)
        for order, basket in enumerate(baskets)
        for product in (*basket, basket[0])
    ]
    rows += [
        (0, -1, quantity) for quantity in (0.0, -1.0, None, float("nan"), float("inf"))
    ]
    return materialize(
        create_small_dataframe(
            spark, rows, "order_id bigint, product_id bigint, quantity double"
        )
    )


def random_baskets(count: int, num_products: int, max_size: int) -> list[list[int]]:
    rng = Random(count)
    return [
        sorted(rng.sample(range(num_products), rng.randint(1, max_size)))
        for _ in range(count)
    ]


def frequent(baskets, sizes, minimum: int) -> dict[tuple, int]:
    counts = Counter(
        itemset
        for basket in baskets
        for size in sizes
        for itemset in combinations(basket, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= minimum}


@pytest.mark.parametrize(
    ("max_small", "minimum"), [(0, 5), (12, 5), (12, 1), (12, 20), (0, 20)]
)
def test_pair_counts_are_exact_for_any_large_basket_threshold(
    spark, monkeypatch, max_small, minimum
):
    monkeypatch.setattr(pairs, "TILE_SIDE", 6)
    baskets = random_baskets(60, 120, 40) + random_baskets(200, 8, 4)
    pairs_df = pairs.product_pairs(
        create_order_lines(spark, baskets), minimum, max_small
    )
    assert collect_counts(
        pairs_df.select(*pairs.PAIR_COLUMNS, "pair_count")
    ) == frequent(baskets, [2], minimum)


def test_full_catalogue_baskets_are_not_exploded_into_pairs(spark):
    baskets = [list(range(40_000))] * 4 + [[3, 5, 8], [8, 50_000]]
    pairs_df = pairs.product_pairs(create_order_lines(spark, baskets))
    assert collect_counts(pairs_df.select(*pairs.PAIR_COLUMNS, "pair_count")) == {
        (3, 5): 5,
        (3, 8): 5,
        (5, 8): 5,
    }


def test_infrequent_pairs_in_large_baskets_are_pruned_before_counting(
    spark, monkeypatch
):
    # Model products as parabolas mod 11 and baskets as points: each product is in 8 baskets, and any two share at most 2.
    parabolas = list(np.ndindex(11, 11, 11))
    baskets = [
        [
            n
            for n, (a, b, c) in enumerate(parabolas)
            if (a * x * x + b * x + c) % 11 == y
        ]
        for x, y in np.ndindex(8, 11)
    ]
    baskets += [baskets[0][:2]] * 4
    candidate_counts = []
    original_pair_up = pairs._pair_up

    def spy_pair_up(*args):
        candidates_df = original_pair_up(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(pairs, "_pair_up", spy_pair_up)
    pairs_df = pairs.product_pairs(create_order_lines(spark, baskets))
    assert (
        collect_counts(pairs_df.select(*pairs.PAIR_COLUMNS, "pair_count"))
        == frequent(baskets, [2], 5)
        != {}
    )
    assert candidate_counts[0] < len(parabolas)


def test_finds_frequent_itemsets_of_every_size(spark_at_scale):
    baskets = (
        random_baskets(150, 12, 7) + [[2, 3, 5, 7, 11, 13]] * 7 + [list(range(15))]
    )
    itemsets_df = find_frequent_itemsets(
        create_order_lines(spark_at_scale, baskets), one_in=20, max_small=6
    )
    expected = frequent(baskets, range(2, 16), minimum=8)
    assert max(map(len, expected)) == 6
    assert rows_of(itemsets_df) == sorted(
        (items, len(items), n, n / len(baskets)) for items, n in expected.items()
    )


def assert_is_page_rank(result_df, baskets) -> None:
    edges = Counter(edge for basket in baskets for edge in permutations(basket, 2))
    index = {
        product: n
        for n, product in enumerate(sorted({product for product, _ in edges}))
    }
    weights = np.zeros((len(index), len(index)))
    for (src, dst), weight in edges.items():
        weights[index[src], index[dst]] = weight
    degrees = weights.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(len(index)) - 0.85 * weights / degrees,
        np.full(len(index), 0.15 / len(index)),
    )

    products, pair_weights, scores = zip(*rows_of(result_df), strict=True)
    assert (products, pair_weights) == (tuple(index), tuple(degrees))
    np.testing.assert_allclose(scores, expected, rtol=0.001)


@pytest.mark.parametrize(
    "baskets",
    [
        [[1, 2], [3]],
        [
            *([0, leaf] for leaf in range(1, 200)),
            *([n, n + 1] for n in range(300, 340)),
            *([[500, 501]] * 400),
            list(range(339, 480)),
        ],
    ],
    ids=["one pair", "star, chain, heavy pair and large basket"],
)
def test_centrality_matches_page_rank_on_edge_case_graphs(spark, baskets):
    assert_is_page_rank(product_centrality(create_order_lines(spark, baskets)), baskets)


@pytest.mark.parametrize(
    ("session", "tables"), [("spark", "medium_shop"), ("spark_at_scale", "awkward")]
)
def test_centrality_matches_page_rank_on_shop_datasets(request, session, tables):
    session, data_dir = map(request.getfixturevalue, (session, tables))
    baskets = rows_of(
        run_sql(
            data_dir,
            f"SELECT list(product_id) FROM ({BASKET_CONTENTS}) GROUP BY order_id",
        )
    )
    assert_is_page_rank(
        product_centrality(read_warehouse(session, data_dir).order_items),
        [row[0] for row in baskets],
    )


def test_centrality_handles_oversized_baskets(spark, monkeypatch):
    monkeypatch.setattr(centrality, "MAX_GATHERED_BASKET", 3)
    baskets = [[1, 2], [1, 2, 3], [3, 4, 5, 6]]
    assert_is_page_rank(product_centrality(create_order_lines(spark, baskets)), baskets)


def test_centrality_iterations_do_not_shuffle_baskets(spark_at_scale):
    baskets = [[n, n + 1] for n in range(8) for _ in range(200 * (n + 1))]
    lines_df = materialize(create_order_lines(spark_at_scale, baskets))
    with stages_run(spark_at_scale) as first_iteration_stages:
        product_centrality(lines_df, error=np.inf)
    with stages_run(spark_at_scale) as full_run_stages:
        assert_is_page_rank(product_centrality(lines_df), baskets)
    assert count_shuffled_rows(full_run_stages) - count_shuffled_rows(
        first_iteration_stages
    ) < len(baskets)


def test_centrality_is_empty_without_co_purchases(spark):
    assert rows_of(product_centrality(create_order_lines(spark, [[1], [2]]))) == []
