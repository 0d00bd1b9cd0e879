"""Tests for the command-line interface."""

import pytest

from logwarden.catalog import JOBS
from logwarden.cli import main
from tests.support import MIDNIGHT, make_request_line, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_backfills_single_day_from_text_files(spark, tmp_path, capsys):
    lines = [
        make_request_line(MIDNIGHT - 60_000, "/eve"),
        make_request_line(MIDNIGHT, "/day"),
    ]
    (tmp_path / "web.log").write_text("\n".join(lines))
    options = f"--input req_log=text:{tmp_path}/web.log --output {tmp_path}/out"
    options += " --first-day 2020-09-14"
    assert main(["hot_pages_backfill", *options.split()]) == 0
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/out/rankings").select("url")
        )
        == [("/day",)] * 2
    )
    assert "/day" in capsys.readouterr().out


def test_report_is_saved(spark, awkward_tables, tmp_path):
    assert (
        main(
            [
                "active_rules",
                "--data",
                str(awkward_tables),
                "--save",
                f"{tmp_path}/rules",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/rules").count() == 6


def test_strict_stream_fails_on_malformed_line(awkward_tables, tmp_path, caplog):
    options = f"--data {awkward_tables} --output {tmp_path} --strict"
    options += " --read-option maxFilesPerTrigger=1"
    assert main(["login_fail_job", *options.split()]) == 1
    assert "is unreadable" in caplog.text


def test_logs_name_of_missing_input(caplog):
    assert main(["fail_runs"]) == 1
    assert "reads logins" in caplog.text
