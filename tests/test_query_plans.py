"""Check physical plans for scalability problems that would not show up on small datasets."""

import re

import pytest
from pyspark.sql import DataFrame

from ordermill import session
from ordermill.analyses import queries
from ordermill.jobs import get_package_jobs

LAZY_JOBS = {
    **get_package_jobs("analyses"),
    **get_package_jobs("insights"),
    **get_package_jobs("sketches"),
}


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_no_cross_joins_python_udfs_or_unbounded_broadcasts(
    spark_at_scale, small_shop, capsys, job
):
    plan = get_query_plan(LAZY_JOBS[job](spark_at_scale, small_shop), capsys)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert all(
        "_noted_slice" in columns
        for columns in re.findall(r"\) BroadcastExchange\nInput (.*)", plan)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark_at_scale, small_shop, capsys
):
    plan = get_query_plan(queries.monthly_revenue(spark_at_scale, small_shop), capsys)
    assert "GreaterThan(quantity,0.0)" in plan
    assert sorted(re.findall("ReadSchema: struct<(.*)>", plan)) == [
        "order_id:bigint,order_date:timestamp_ntz",
        "order_id:bigint,quantity:double,unit_price:double,discount_percent:double",
    ]


def test_order_join_reuses_aggregation_shuffle(spark_at_scale, small_shop, capsys):
    plan = get_query_plan(queries.customer_revenue(spark_at_scale, small_shop), capsys)
    assert (
        sorted(re.findall(r"hashpartitioning\((\w+)", plan))
        == ["customer_id"] * 2 + ["order_id"] * 2
    )


def test_cluster_requires_shared_folder_config(spark, monkeypatch):
    monkeypatch.setattr(session, "SHARED_FOLDER_SETTING", "spark.unset.dir")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        session.get_shared_folder(spark)
