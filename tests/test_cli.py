import json
import re
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from ordermill.cli import main
from ordermill.jobs import get_all_jobs
from ordermill.quality.plain_sql import CLEAN_ORDERS
from tests.support import run_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_jobs_command_lists_names_and_descriptions(capsys):
    assert main(["jobs"]) == 0
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and job.__doc__ in stdout for name, job in get_all_jobs().items()
    )


@pytest.mark.parametrize(
    ("arguments", "hint"),
    [
        (["report", "shop", "--report", "profit"], "top_customers"),
        (
            ["run", "monthly_revenue", "shop", "--every", "1 minute"],
            "does not take --every",
        ),
        (["refresh", "shop", "out", "--as-of", "soon"], "--as-of"),
    ],
)
def test_invalid_arguments_print_usage_error(capsys, arguments, hint):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
    assert hint in capsys.readouterr().err


def test_report_command_prints_report(small_shop, capsys):
    assert main(["report", small_shop, "--report", "segments", "--until", "now"]) == 0
    assert "| Segment    | Customer Count |" in capsys.readouterr().out


def test_failures_return_nonzero_exit_code(small_shop, tmp_path, output, capsys):
    assert main(["refresh", str(tmp_path), output]) == 1
    assert "Stage 'validate' failed" in capsys.readouterr().err
    assert main(["report", str(tmp_path)]) == 1
    assert main(["analyze", str(tmp_path), output, "--suite", "cohorts"]) == 1
    (tmp_path / "bad.sql").write_text("SELECT 1; SELEKT 2")
    assert main(["sql", small_shop, str(tmp_path / "bad.sql")]) == 1


def test_validate_stage_runs_standalone_on_seeded_export(small_shop, tmp_path, output):
    assert main(["seed", small_shop, str(tmp_path)]) == 0
    assert main(["refresh", str(tmp_path), output, "--stage", "validate"]) == 0
    assert {path.name for path in Path(output).iterdir() if path.is_dir()} == {
        "received",
        "validation",
        "audit",
    }


def test_refresh_logs_all_counts_and_defaults_as_of_to_now(awkward, output, caplog):
    assert main(["refresh", awkward, output, "--through", "load"]) == 0
    log_rows_by_stage = Counter(
        re.findall(r"^\| (read|validate|clean|load) ", caplog.text, re.MULTILINE)
    )
    assert log_rows_by_stage == {"read": 4, "validate": 17, "clean": 13, "load": 8}
    as_of = datetime.fromisoformat(
        json.loads(Path(output, "_progress.json").read_text())["as_of"]
    )
    assert timedelta(0) <= datetime.now() - as_of < timedelta(hours=1)


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_run_command_saves_result_and_refuses_to_overwrite(
    awkward, output, capsys, file_format
):
    arguments = [
        "run",
        "clean_orders",
        awkward,
        "--as-of",
        "now",
        "--save",
        output,
        "--format",
        file_format,
    ]
    assert main(arguments) == 0
    assert f"{run_sql(awkward, CLEAN_ORDERS).num_rows} rows" in capsys.readouterr().out
    assert main(arguments) == 1
