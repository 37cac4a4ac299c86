from contextlib import suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pytest

from ordermill.analyses import aggregations, cohorts, segmentation, trends
from ordermill.analyses.catalog import SUITES, Analysis
from ordermill.functions import dates
from ordermill.plans import plain_sql, queries, refresh
from ordermill.plans.refresh import STAGES, Refresh, StageFailedError
from ordermill.plans.sql_file import run_script, split_statements, create_sql_session
from ordermill.quality import cleaning, validation
from ordermill.reports.publishing import build_report_digest
from ordermill.schema import TABLES
from ordermill.sources.tables import read_export
from ordermill.warehouse.tables import read_warehouse
from tests.support import (
    assert_same_rows,
    rows_of,
    count_input_rows,
    run_sql,
    stages_run,
)


def fail(*_):
    raise OSError("disk full")


def test_refresh_resumes_from_failed_stage(spark, awkward, output, monkeypatch):
    pipeline = Refresh(spark, awkward, output)
    with monkeypatch.context() as patch, pytest.raises(
        StageFailedError, match="'load' failed.*disk full"
    ):
        patch.setattr(refresh, "load_warehouse", fail)
        pipeline.run()
    assert spark.read.csv(f"{output}/validation", header=True).count() == 17
    assert not Path(pipeline.reports_folder).exists()

    assert pipeline.run() == ["load", "analyze", "report"]
    assert_same_rows(
        build_report_digest(spark, pipeline.reports_folder),
        run_sql(awkward, plain_sql.REFRESHED_REPORT_DIGEST),
    )
    assert len(list(Path(output, "analyses").iterdir())) == 29


def test_refresh_restarts_after_completion_or_input_change(
    spark, empty_shop, output, monkeypatch
):
    for stage in STAGES:
        monkeypatch.setattr(refresh._StageRunner, stage, lambda _: None)
    with monkeypatch.context() as patch, pytest.raises(StageFailedError):
        patch.setattr(refresh._StageRunner, "report", fail)
        Refresh(spark, empty_shop, output).run()

    new_pipeline = Refresh(spark, empty_shop, output, as_of=datetime(2030, 1, 1))
    assert new_pipeline.run() == new_pipeline.run() == list(STAGES)


def test_resumed_refresh_keeps_original_as_of_time(spark, shop, output, monkeypatch):
    clock = (datetime(2024, month, 1) for month in range(1, 13))
    monkeypatch.setattr(dates, "now", lambda: next(clock))
    folder = shop(raw_orders=[(1, "1", "2024-01-15T10:00:00", None, None)])
    pipeline = Refresh(
        spark, folder, output, as_of=None, date_formats=["yyyy-MM-dd'T'HH:mm:ss"]
    )
    with monkeypatch.context() as patch, pytest.raises(StageFailedError):
        patch.setattr(refresh, "clean_export", fail)
        pipeline.run()

    assert pipeline.run(until="load") == ["clean", "load"]
    assert rows_of(pipeline.audit().groupBy("as_of").count()) == [
        (datetime(2024, 1, 1), 42)
    ]
    flagged = (
        pipeline.audit()
        .filter("stage = 'clean' AND row_count > 0")
        .select("check_name")
    )
    assert rows_of(flagged) == [
        ("date_format_fixed",),
        ("future_dated_orders_flagged",),
    ]


def test_deduplicated_export_is_validated_and_cleaned_without_extra_shuffle(
    spark_at_scale, awkward
):
    deduplicated = cleaning.DeduplicatedExport(read_export(spark_at_scale, awkward))
    for result in (
        validation.validate_export(deduplicated),
        *(cleaning.clean_table(deduplicated, t) for t in TABLES),
    ):
        assert (
            "hashpartitioning"
            not in result._jdf.queryExecution().executedPlan().toString()
        )


def test_failing_analysis_does_not_stop_suite(spark, awkward, output, monkeypatch):
    monkeypatch.setitem(
        SUITES, "cohorts", (Analysis("broken", fail, ""), *SUITES["cohorts"])
    )
    results = queries.run_analyses(spark, awkward, suite="cohorts", output=output)

    assert rows_of(results.filter("NOT succeeded")) == [
        ("broken", "cohorts", None, False)
    ]
    assert {path.name for path in Path(output).iterdir()} == set(
        plain_sql.ANALYSES["cohorts"]
    )


def test_analyses_with_shared_intermediates_write_correct_results(
    spark, awkward, output
):
    queries.run_analyses(spark, awkward, output=output)
    for suite_queries in plain_sql.ANALYSES.values():
        for name, query in suite_queries.items():
            assert_same_rows(
                spark.read.parquet(f"{output}/{name}"), run_sql(awkward, query)
            )


def test_analyses_with_shared_intermediates_do_not_rescan_fact_tables(spark, shop):
    orders = [(n, n % 5, datetime(2024, n % 3 + 1, 1), None, None) for n in range(3000)]
    folder = shop(
        dw_customers=[(n, f"Customer {n}", None, None, None) for n in range(5)],
        dw_orders=orders,
        dw_order_items=[(n, n, 1, 1.0, 2.0, 0.0) for n in range(3000)],
    )
    warehouse = read_warehouse(spark, folder).sharing()
    for analysis in (
        trends.running_revenue,
        segmentation.spend_tiers,
        cohorts.assignments,
    ):
        analysis(warehouse)

    others = (
        aggregations.customer_stats,
        aggregations.monthly_revenue,
        cohorts.churned_customers,
        segmentation.rfm_base,
    )
    with stages_run(spark) as stages:
        assert [len(rows_of(analysis(warehouse))) for analysis in others] == [
            5,
            3,
            0,
            5,
        ]
    assert count_input_rows(stages) < len(orders)


@pytest.mark.parametrize("sharing", [False, True])
def test_customer_metrics_with_guests_duplicate_ids_empty_orders_and_large_sums(
    spark, shop, sharing
):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 12, 31)
    orders = [
        (1, 1, early),
        (1, 1, early),
        (None, 1, None),
        (2, 2, early),
        (3, None, late),
        (4, 3, None),
        (5, 3, None),
    ]
    prices = [(1, 10.0), (1, None), (3, 7.0), (None, 9.0), (4, 6e23), (5, 6e23)]
    folder = shop(
        dw_customers=[(n, None, None, None, None) for n in (1, 2, 2, 3, 4, None)],
        dw_orders=[(*order, None, None) for order in orders],
        dw_order_items=[
            (n, order_id, 1, 1.0, price, 0.0)
            for n, (order_id, price) in enumerate(prices)
        ],
    )
    warehouse = (
        read_warehouse(spark, folder).sharing()
        if sharing
        else read_warehouse(spark, folder)
    )
    assert rows_of(aggregations.customer_stats(warehouse).drop("customer_name")) == [
        (1, 3, 20, 10),
        *[(2, 1, None, None)] * 2,
        (3, 2, pytest.approx(1.2e24), pytest.approx(6e23)),
    ]
    churned = cohorts.churned_customers(warehouse)
    assert rows_of(churned.select("customer_id", "days_since_last_order")) == [
        (1, 365),
        (2, 365),
    ]


def test_statements_are_split_on_semicolons_and_titles():
    lines = [
        "-- A note; not a title",
        "-- 1. Quoted",
        """SELECT ';', "--", `a;b` /* ; */ -- it's; fine""",
        "-- 2. Two in a row",
        "-- -------------",
        "SELECT 1;; SELECT 2;",
        "-- -------------",
        "A note below a rule",
        "-- 3. Nothing follows",
    ]
    script = "\n".join(lines)
    assert split_statements(script) == [
        ("1. Quoted", """SELECT ';', "--", `a;b` /* ; */ -- it's; fine"""),
        ("2. Two in a row", "SELECT 1"),
        ("Statement 3", "SELECT 2"),
    ]


def test_indented_numbered_comment_does_not_split_statement():
    query = (
        "SELECT * FROM orders\r\n   -- 1. only cancelled\r\nWHERE status = 'CANCELLED'"
    )
    assert split_statements(f"-- 7. Called off\r\n{query};") == [
        ("7. Called off", query)
    ]


def test_statement_is_fully_evaluated_exactly_once(spark, empty_shop):
    session = create_sql_session(spark, empty_shop)
    call_count = spark.sparkContext.accumulator(0)
    session.udf.register("counted", lambda _: call_count.add(1) or True, "boolean")
    script = """SELECT id, id, NULL FROM range(0, 500, 1, 7) WHERE counted(id);
                SELECT id FROM range(0, 500, 1, 7) ORDER BY id DESC;
                SELECT id, 1 / (499 - id) FROM range(500)"""
    udf_result, sorted_result, failed_result = run_script(session, script)
    assert (
        udf_result.row_count,
        call_count.value,
        udf_result.preview.first_rows[1],
    ) == (500, 500, (1, 1, None))
    assert [number for (number,) in sorted_result.preview.first_rows] == list(
        range(499, 489, -1)
    )
    assert "DIVIDE_BY_ZERO" in failed_result.error


def test_stored_script_row_counts_match_duckdb(spark, small_shop):
    scripts = dict(
        rows_of(run_sql(small_shop, "SELECT script_id, sql_text FROM sql_scripts"))
    )
    ctes = ", ".join(
        f"{name} AS (FROM dw_{name})"
        for name in ("customers", "products", "orders", "order_items")
    )

    def count_rows(query):
        with suppress(duckdb.Error):
            return run_sql(
                small_shop, f"WITH {ctes} FROM ({query.replace('julianday', 'julian')})"
            ).num_rows

    assert rows_of(
        queries.run_sql_scripts(spark, small_shop).select(
            "script_id", "statement_no", "row_count"
        )
    ) == [
        (script_id, statement_no, count_rows(statement.sql))
        for script_id, script in scripts.items()
        for statement_no, statement in enumerate(split_statements(script or ""), 1)
    ]


def test_sql_file_continues_after_error_and_does_not_leak_temp_views(
    spark, awkward, tmp_path
):
    script = tmp_path / "mine.sql"
    script.write_text(
        """CREATE TEMPORARY VIEW late AS SELECT * FROM orders WHERE is_future_dated = 1;
           SELECT nothing FROM orders;
           SELECT * FROM late"""
    )
    results = queries.run_sql_file(
        spark, awkward, path=str(script), as_of=datetime(2025, 1, 1)
    ).collect()

    future_order_count = run_sql(
        awkward, "FROM dw_orders WHERE order_date > '2025-01-01'"
    ).num_rows
    assert [(row.succeeded, row.row_count) for row in results] == [
        (True, 0),
        (False, None),
        (True, future_order_count),
    ]
    assert "nothing" in results[1].error
    assert len(results[2].preview.splitlines()) == 2 + 10 + 1
    assert not spark.catalog.tableExists("late")


def test_default_sql_file_returns_one_row_per_group(spark, awkward):
    groups = ["region_code FROM dw_orders", "year(order_date) FROM dw_orders"]
    groups += ["customer_type FROM dw_customers", "category FROM dw_products"]
    expected = [
        (n, True, run_sql(awkward, f"SELECT DISTINCT {group}").num_rows)
        for n, group in enumerate(groups, 1)
    ]
    assert (
        rows_of(
            queries.run_sql_file(spark, awkward).select(
                "statement_no", "succeeded", "row_count"
            )
        )
        == expected
    )


def test_scripts_can_use_sqlite_date_functions(spark, shop):
    timestamps = [
        datetime(2024, 1, 31, 23, 5),
        datetime(2024, 3, 1),
        datetime(2024, 3, 3),
    ]
    session = create_sql_session(
        spark,
        shop(dw_orders=[(n, 1, ts, None, None) for n, ts in enumerate(timestamps)]),
    )
    script = """
        SELECT strftime('%Y-%m', order_date) AS month, count(*) FROM orders GROUP BY month ORDER BY month;
        SELECT strftime('%d %H:%M', min(order_date)) FROM orders GROUP BY customer_id;
        SELECT CAST(julianday(max(date(order_date))) - julianday(min(date(order_date))) AS INTEGER) FROM orders;
        SELECT julianday('2000-01-01 12:00:00'), CAST(strftime('%m', date('2024-03-01')) AS INTEGER);
        SELECT strftime('%s %%Y', '1970-01-02'), strftime('%j', 'now'), julianday('now') - julianday('2026-08-01');
        SELECT strftime('%W', order_date) FROM orders"""
    *results, unsupported_format_result = run_script(session, script)
    assert "strftime knows only" in unsupported_format_result.error
    assert [
        result.error or list(map(tuple, result.preview.first_rows))
        for result in results
    ] == [
        [("2024-01", 1), ("2024-03", 2)],
        [("31 23:05",)],
        [(32,)],
        [(2451545.0, 3)],
        [("86400 %Y", "221", 8.0)],
    ]
