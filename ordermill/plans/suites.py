"""Run the standard analysis suites and save their results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ordermill.analyses.catalog import SUITES, Analysis
from ordermill.plans.outcomes import PREVIEW_ROWS, Outcome, Preview, run_step, show
from ordermill.session import map_in_parallel
from ordermill.sources.tables import (
    attach_observation,
    create_small_dataframe,
    write_parquet,
)
from ordermill.warehouse.tables import Warehouse


def select_analyses(suite: str) -> list[Analysis]:
    """Return the analyses in the given suite, or in every suite for ``all``."""
    if suite != "all" and suite not in SUITES:
        raise ValueError(
            f"There is no suite {suite!r}. Choose all or one of: {', '.join(SUITES)}."
        )
    return [
        analysis
        for name, analyses in SUITES.items()
        if suite in ("all", name)
        for analysis in analyses
    ]


def run_suite(warehouse: Warehouse, folder: str, suite: str = "all") -> list[Outcome]:
    """Write each analysis's full result under its name and log a preview. A failed analysis does not stop the others.

    Shared intermediate tables, such as the join of orders and order items, are computed only once.
    """
    shared_warehouse = warehouse.sharing()

    def run_analysis(analysis: Analysis) -> Preview:
        result_df, observation = attach_observation(
            analysis.build(shared_warehouse), {"rows": count("*")}
        )
        saved_df = write_parquet(result_df, f"{folder}/{analysis.name}")
        return Preview(
            saved_df.columns,
            saved_df.orderBy(*analysis.sort_columns()).take(PREVIEW_ROWS),
            observation.get["rows"],
        )

    outcomes = map_in_parallel(
        warehouse.spark,
        lambda analysis: run_step(analysis.name, lambda: run_analysis(analysis)),
        select_analyses(suite),
    )
    show(outcomes)
    return outcomes


def outcome_table(spark: SparkSession, outcomes: list[Outcome]) -> DataFrame:
    """Return one row per executed analysis, with its suite, row count and status."""
    suite_by_analysis = {
        analysis.name: suite
        for suite, analyses in SUITES.items()
        for analysis in analyses
    }
    rows = [
        (
            outcome.title,
            suite_by_analysis[outcome.title],
            outcome.row_count,
            outcome.succeeded,
        )
        for outcome in outcomes
    ]
    return create_small_dataframe(
        spark,
        rows,
        "analysis string, suite string, row_count bigint, succeeded boolean",
    )
