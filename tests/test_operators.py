"""Skew-safe operators match Spark's built-in equivalents without sending all rows of a hot key to one task."""

from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    lag,
    lead,
    lit,
    rank,
    row_number,
    spark_partition_id,
)

from ordermill.operators import windows
from ordermill.operators.calendar import fill_gaps
from ordermill.operators.components import connected_components
from ordermill.operators.counting import find_orphan_keys
from ordermill.operators.joins import (
    SaltedJoin,
    join_dimension,
    prune_dimension,
    repeated_lookup,
)
from ordermill.operators.materialize import materialize, release
from ordermill.operators.merge import upsert
from ordermill.operators.selection import ntile, select_rows_at_positions
from ordermill.operators.slicing import descending
from ordermill.session import create_child_session, get_shared_folder
from ordermill.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def cluster(spark_at_scale):
    return create_child_session(spark_at_scale, {"spark.sql.shuffle.partitions": "16"})


@pytest.fixture(scope="module")
def skewed(cluster) -> DataFrame:
    """Return a DataFrame where half the rows share one team and a third share one score. Both columns contain nulls."""
    return cluster.range(0, 30_000, numPartitions=32).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 11 > 0 THEN id % 997 END AS team",
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 17 > 0 THEN hash(id) % 2000 END AS score",
    )


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("group", [[], ["team"]])
def test_windows_without_ties(skewed, group):
    actual = windows.with_window(
        skewed,
        group,
        [*descending("score"), "id"],
        number=windows.row_number(),
        so_far=windows.running_sum("id", "bigint"),
        previous=windows.lag("id"),
        following=windows.lead("id"),
    )
    window = Window.partitionBy(*group).orderBy(desc("score"), "id")
    native = {
        "number": row_number(),
        "so_far": F.sum("id"),
        "previous": lag("id"),
        "following": lead("id"),
    }
    assert_same_rows(
        actual,
        skewed.withColumns(
            {name: function.over(window) for name, function in native.items()}
        ),
    )
    assert largest_partition_fraction(actual) < 0.15


@pytest.mark.parametrize("group", [[], ["team"]])
def test_ranks_with_a_third_of_the_rows_tied(skewed, group):
    actual = windows.with_window(
        skewed, group, ["score"], place=windows.rank(), dense=windows.dense_rank()
    )
    window = Window.partitionBy(*group).orderBy("score")
    assert_same_rows(
        actual,
        skewed.withColumns(
            {"place": rank().over(window), "dense": dense_rank().over(window)}
        ),
    )
    assert largest_partition_fraction(actual) < 0.15


@pytest.mark.parametrize("rows", [0, 1, 3, 7, 29_999])
def test_ntile_matches_native_ntile(skewed, rows):
    df = skewed.where(col("id") < rows).coalesce(3)
    native = F.ntile(5).over(Window.orderBy("score", "id"))
    assert_same_rows(
        df.withColumn("tile", ntile(df, ["score", "id"], 5)),
        df.withColumn("tile", native),
    )


def test_select_rows_at_positions(skewed):
    actual = select_rows_at_positions(
        skewed, ["team"], ["score", "id"], ["1", "group_size", "100"]
    ).select("id", "place_index")
    window = Window.partitionBy("team")
    expected = (
        skewed.withColumns(
            {
                "place": row_number().over(window.orderBy("score", "id")),
                "size": count("*").over(window),
            }
        )
        .selectExpr(
            "id",
            "posexplode(array(place = 1, place = size, place = 100)) AS (place_index, is_there)",
        )
        .where("is_there")
    )
    assert_same_rows(actual, expected.drop("is_there"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_dimension_distributes_identical_hot_key_rows(cluster, skewed, how):
    facts = skewed.select("team")
    teams = cluster.range(900).selectExpr("id AS team", "-id AS name")
    assert_same_rows(
        join_dimension(facts, teams, "team", how), facts.join(teams, "team", how)
    )
    assert (
        largest_partition_fraction(join_dimension(facts, teams, "team", how))
        < 0.2
        < largest_partition_fraction(facts.join(teams, "team", how))
    )


def test_repeated_lookup_joins_multiple_dimensions(cluster, skewed):
    with repeated_lookup(skewed, "team") as join:
        for size in (5, 900):
            teams = cluster.range(size).toDF("team")
            assert_same_rows(join(teams), skewed.join(teams, "team"))


def test_prune_dimension_keeps_only_referenced_rows(spark):
    facts = create_small_dataframe(spark, [(2,), (2,), (None,), (99,)], "id bigint")
    assert rows_of(prune_dimension(spark.range(10), facts, "id")) == [(2,)]


def test_find_orphan_keys_aggregates_before_join(cluster, skewed):
    unmatched = find_orphan_keys(skewed, cluster.range(8, 997).toDF("team"), "team")
    assert rows_of(unmatched) == rows_of(
        skewed.where("team IS NULL OR team < 8").groupBy("team").count()
    )
    plan = unmatched._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(1)
    chain = rng.sample(range(-100, 200), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, n) for n in range(1000, 1400)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        rows_of(
            connected_components(
                create_small_dataframe(spark, edges * 2, "a bigint, b bigint")
            )
        )
        == expected
    )


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_upsert_treats_null_and_nan_as_values(request, session):
    spark = request.getfixturevalue(session)
    nan = float("nan")
    target = create_small_dataframe(
        spark, [(1, nan), (2, None), (3, 1.0), (4, 1.0)], "id int, value double"
    )
    source = create_small_dataframe(
        spark, [(1, nan), (2, None), (3, None), (5, None)], "id int, value double"
    )
    assert rows_of(upsert(target, source, "id")) == [
        (1, "NaN", "unchanged"),
        (2, None, "unchanged"),
        (3, None, "updated"),
        (4, 1.0, "kept"),
        (5, None, "inserted"),
    ]


def test_gaps_are_filled_with_zeros(spark):
    series = create_small_dataframe(
        spark, [(date(2024, 3, 9), 5), (date(2024, 3, 11), 7)], "day date, orders int"
    )
    filled = fill_gaps(series, "day", until=lit(date(2024, 3, 12)))
    assert [(day.day, orders) for day, orders in rows_of(filled)] == [
        (9, 5),
        (10, 0),
        (11, 7),
        (12, 0),
    ]


def test_materialize_writes_to_shared_folder(spark):
    materialized = materialize(spark.range(5))
    assert materialized.inputFiles()
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized.inputFiles()
    )
    assert materialize(materialized) is materialized


def test_hot_key_in_single_partition_uses_all_salt_buckets(spark):
    facts = spark.range(30_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    salted_join = SaltedJoin.for_hot_keys(facts, ["key"])
    salts = (
        salted_join.spread(facts)
        .where("key = 0")
        .select(*salted_join.join_keys)
        .distinct()
    )
    assert salts.count() == max(salted_join.ways.values()) > 3


def test_only_materialized_tables_are_released(spark, output):
    spark.range(3).write.parquet(output)
    source = spark.read.parquet(output)
    materialized = materialize(spark.range(3))
    source_file, materialized_file = (
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (source, materialized)
    )
    release(source, materialized, materialized)
    assert source_file.exists() and not materialized_file.exists()


def test_connected_components_retains_only_one_intermediate_table(spark):
    shared_folder = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_tables = set(shared_folder.glob("ordermill/intermediate-*"))
    connected_components(spark.range(40).selectExpr("id", "id + 1 AS next"))
    assert (
        len(set(shared_folder.glob("ordermill/intermediate-*")) - existing_tables) == 1
    )
