"""The full refresh: validate an export, clean it, load the warehouse, run the analyses and publish the reports.

Each stage reads the previous stage's output and overwrites its own, so any stage can be rerun. The first three
stages also log and write audit records, which together account for every raw row.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions import dates
from ordermill.operators.counting import ROW_COUNT_COL, union_all
from ordermill.plans.outcomes import summarize_error
from ordermill.plans.suites import run_suite
from ordermill.quality.cleaning import DeduplicatedExport, clean_export
from ordermill.quality.validation import validate_export
from ordermill.reports.publishing import publish_reports
from ordermill.reports.rendering import render_table
from ordermill.schema import DEFAULT_AS_OF, TABLES, to_ddl
from ordermill.session import run_in_parallel
from ordermill.sources import files
from ordermill.sources.csv import read_csv, write_csv
from ordermill.sources.tables import (
    Tables,
    export_path,
    read_cleaned,
    read_export,
    create_small_dataframe,
)
from ordermill.warehouse.loading import load_warehouse
from ordermill.warehouse.tables import Warehouse, read_warehouse

STAGES = ("validate", "clean", "load", "analyze", "report")
AUDITED_STAGES = STAGES[:3]

_AUDIT_COLUMNS = {
    "stage": "string",
    "table_name": "string",
    "check_name": "string",
    "row_count": "bigint",
}
_AUDIT_SCHEMA = f"{to_ddl(_AUDIT_COLUMNS)}, as_of timestamp_ntz"

log = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"Stage {stage!r} failed. {summarize_error(cause)}")
        self.stage = stage


@dataclass(frozen=True)
class Refresh:
    """A full refresh of the ``output`` folder from the ``export`` folder.

    If ``as_of`` is None, the current time is captured once and saved with the run. ``date_formats`` are fallback
    Spark datetime patterns that the cleaning stage tries on order dates matching none of its built-in formats.
    """

    spark: SparkSession
    export: str
    output: str
    as_of: datetime | None = DEFAULT_AS_OF
    date_formats: Sequence[str] = ()

    @property
    def reports_folder(self) -> str:
        return f"{self.output}/reports"

    def run(self, until: str = STAGES[-1]) -> list[str]:
        """Run the stages in order, stopping at the first failure, and return the names of the stages that ran.

        If the previous run stopped early and had the same inputs, resume it using its saved as-of time.
        """
        end = _get_stage_index(until) + 1
        inputs = self._inputs()
        finished, as_of = self._progress(inputs)
        if finished >= end:
            finished, as_of = 0, self.as_of or dates.now()

        self._record(inputs, finished, as_of)
        runner = _StageRunner(self, as_of)
        for stage_no, stage in enumerate(STAGES[finished:end], finished + 1):
            runner.run(stage)
            self._record(inputs, stage_no, as_of)
        return list(STAGES[finished:end])

    def run_stage(self, stage: str) -> None:
        """Run a single stage using the latest output and as-of time of its upstream stages."""
        stage_index = _get_stage_index(stage)
        inputs = self._inputs()
        finished, as_of = self._progress(inputs)
        self._record(inputs, min(finished, stage_index), as_of)
        _StageRunner(self, as_of).run(stage)
        if finished >= stage_index:
            self._record(inputs, stage_index + 1, as_of)

    def audit(self) -> DataFrame:
        """Return the saved read, validate, clean and load row counts, each with the as-of time of its stage."""
        return union_all(
            read_csv(self.spark, f"{self.output}/audit/{name}", _AUDIT_SCHEMA)
            for name in AUDITED_STAGES
        )

    def _progress(self, inputs: list[str]) -> tuple[int, datetime]:
        """Return the number of finished stages for these inputs and the as-of time to resume with."""
        progress = json.loads(files.read_text(self.spark, self._progress_file) or "{}")
        if progress.get("inputs") == inputs:
            as_of = datetime.fromisoformat(progress["as_of"])
            if self.as_of in (None, as_of):
                return progress["finished"], as_of
        return 0, self.as_of or dates.now()

    def _record(self, inputs: list[str], finished: int, as_of: datetime) -> None:
        progress = {"inputs": inputs, "as_of": as_of.isoformat(), "finished": finished}
        files.write_text(self.spark, self._progress_file, json.dumps(progress))

    @property
    def _progress_file(self) -> str:
        return f"{self.output}/_progress.json"

    def _inputs(self) -> list[str]:
        paths = (export_path(self.spark, self.export, table) for table in TABLES)
        return [
            *(files.signature(self.spark, path) for path in paths),
            *self.date_formats,
        ]


def _get_stage_index(stage: str) -> int:
    if stage not in STAGES:
        raise ValueError(
            f"There is no stage {stage!r}. Choose one of: {', '.join(STAGES)}."
        )
    return STAGES.index(stage)


class _StageRunner:
    """Executes the stages of a single pipeline run.

    Cleaning reuses the deduplicated export from validation, and analyses and reports share the intermediate tables
    derived from the loaded warehouse.
    """

    def __init__(self, pipeline: Refresh, as_of: datetime):
        self._refresh = pipeline
        self._spark = pipeline.spark
        self._output = pipeline.output
        self._as_of = as_of
        self._distinct: DeduplicatedExport | None = None

    def run(self, stage: str) -> None:
        stage_fn: Callable[[], None] = getattr(self, stage)
        log.info("Stage %s, as of %s", stage, self._as_of)
        try:
            stage_fn()
        except Exception as error:
            raise StageFailedError(stage, error) from error

    def validate(self) -> None:
        self._distinct = DeduplicatedExport(self._read_export())
        issues_df = validate_export(self._distinct, self._as_of)
        raw_counts_df = union_all(
            self._distinct[table].selectExpr(
                f"'{table.name}' AS name",
                f"coalesce(sum({ROW_COUNT_COL}), 0) AS raw_rows",
            )
            for table in TABLES
        )
        issues, raw_counts = run_in_parallel(
            self._spark, issues_df.collect, raw_counts_df.collect
        )
        write_csv(
            create_small_dataframe(
                self._spark, issues, issues_df.schema.toDDL()
            ).coalesce(1),
            f"{self._output}/validation",
        )
        read_entries = [
            ("read", table, "raw_rows", row_count) for table, row_count in raw_counts
        ]
        self._audit(
            "validate", [*read_entries, *(("validate", *issue) for issue in issues)]
        )

    def clean(self) -> None:
        export = self._distinct or self._read_export()
        formats = self._refresh.date_formats
        entries = clean_export(
            export, f"{self._output}/cleaned", self._as_of, date_formats=formats
        ).collect()
        if self._distinct:
            self._distinct.release()
        self._audit("clean", [("clean", *entry) for entry in entries])

    def load(self) -> None:
        cleaned_tables = read_cleaned(self._spark, f"{self._output}/cleaned")
        counts_df = load_warehouse(
            cleaned_tables, f"{self._output}/warehouse", f"{self._output}/quarantine"
        )
        checks = counts_df.columns[1:]
        self._audit(
            "load",
            [
                ("load", row[0], check, row[check])
                for row in counts_df.collect()
                for check in checks
            ],
        )

    def analyze(self) -> None:
        outcomes = run_suite(self._warehouse, f"{self._output}/analyses")
        failed = [outcome.title for outcome in outcomes if not outcome.succeeded]
        if failed:
            raise RuntimeError(f"These analyses failed: {', '.join(failed)}.")

    def report(self) -> None:
        publish_reports(self._warehouse, self._refresh.reports_folder)

    def _read_export(self) -> Tables:
        return read_export(self._spark, self._refresh.export, self._output)

    def _audit(self, stage: str, entries: Sequence[tuple]) -> None:
        audit_df = create_small_dataframe(
            self._spark, [(*entry, self._as_of) for entry in entries], _AUDIT_SCHEMA
        )
        write_csv(audit_df.coalesce(1), f"{self._output}/audit/{stage}")
        log.info("%s\n", render_table(list(_AUDIT_COLUMNS), entries))

    @cached_property
    def _warehouse(self) -> Warehouse:
        return read_warehouse(self._spark, f"{self._output}/warehouse").sharing()
