"""Test the CLI, which reuses the test suite's SparkSession."""

from pathlib import Path

import pytest

from chalkline.catalog import JOBS
from chalkline.cli import main
from tests.support.examples import (
    DEPT_LINES,
    EXPECTED,
    SCHEDULE_LINES,
    read_text,
    write_text,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    job_lines = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [words[0] for words in job_lines if len(words) > 4] == list(JOBS)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_report_accepts_options_and_fails_on_existing_output(tmp_path):
    input_path = write_text(tmp_path / "in.csv", DEPT_LINES)
    command = [
        "report",
        "size_share_by_dept",
        input_path,
        f"{tmp_path}/out",
        "--keep-ties",
    ]
    assert main(command) == 0
    assert main(command) == 1
    assert read_text(tmp_path / "out")[:2] == ["BIO~025\t020-059", "BIO~025\t220-Inf"]


def test_unsupported_report_option_is_usage_error():
    with pytest.raises(SystemExit, match="2"):
        main(["report", "size_share_by_year", "in", "out", "--basis", "capacity"])


def test_reports_fails_on_missing_input_and_can_be_resumed(tmp_path):
    schedule_path = write_text(tmp_path / "schedule.csv", SCHEDULE_LINES)
    command = ["reports", schedule_path, f"{tmp_path}/dept.csv", f"{tmp_path}/out"]
    assert main(command) == 1
    write_text(tmp_path / "dept.csv", DEPT_LINES)
    assert main([*command, "--resume"]) == 0
    assert (
        read_text(tmp_path / "out" / "size_share_by_dept")
        == EXPECTED["size_share_by_dept"]
    )


@pytest.mark.parametrize("job", ["day_code_audit", "year_size_histogram"])
def test_run_writes_job_output(spark, tmp_path, small_dir, job):
    assert main(["run", job, small_dir, f"{tmp_path}/out"]) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/out").count()
        == JOBS[job](spark, small_dir).count()
    )
