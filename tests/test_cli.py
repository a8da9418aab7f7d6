from __future__ import annotations

import functools
import json

import pytest

from tests.helpers import assert_same_rows, run_reference_sql
from tillbook import cli
from tillbook.catalog import JOBS
from tillbook.sinks.pacing import RateLimit


def test_runs_job_with_options_and_saves_result(spark, monkeypatch, odd_data, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    result_path = f"{tmp_path}/result"
    cli.main(
        [
            "offer_sales",
            odd_data,
            "--period",
            "2023-01-15..2023-02-01",
            "--save",
            result_path,
        ]
    )
    period_query = "FROM result WHERE billdate BETWEEN '2023-01-15' AND '2023-02-01'"
    assert_same_rows(
        spark.read.parquet(result_path),
        run_reference_sql(odd_data, "offer_sales", period_query),
    )


def test_reads_and_imports_csv_directories(spark, monkeypatch, tmp_path, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (tmp_path / "in/names/item").mkdir(parents=True)
    (tmp_path / "in/names/item/all.csv").write_text("007,Soap_5")
    cli.main(["records", f"{tmp_path}/in", "--output-dir", f"{tmp_path}/out"])
    assert "[007, Soap_5]" in capsys.readouterr().out
    cli.main(
        [
            "back_office",
            f"{tmp_path}/data",
            f"{tmp_path}/in",
            "--exported-on",
            "2023-06-01",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/data/book_masters.parquet").first().entry_value
        == "007"
    )


def test_job_that_writes_files_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["scorecard", "data"])
    assert "--output-dir" in capsys.readouterr().err


def capture_job_parameters(monkeypatch, job_name, *cli_args):
    """Return the keyword arguments the CLI passes to a job, without running the job."""
    captured = {}

    @functools.wraps(JOBS[job_name])
    def capture_options(spark, data_dir, **options):
        captured.update(options)
        raise SystemExit

    monkeypatch.setattr(cli, "build_session", lambda: None)
    monkeypatch.setitem(JOBS, job_name, capture_options)
    with pytest.raises(SystemExit):
        cli.main([job_name, "data", "--output-dir", "out", *cli_args])
    return captured


def test_posting_job_accepts_service_rate_limit_and_layout_options(
    monkeypatch, tmp_path
):
    # The URL, token and IDs are dummy values.
    config_files = {
        "credentials": {"Authorization": "Bearer made-up"},
        "accounts": {"tax_ids": {"5": "five"}},
        "layouts": {"name": "own", "kind": "bill", "marker": 2, "number": 2, "rate": 3},
    }
    cli_args = [
        "--address",
        "bill=https://books.invalid/?org=1",
        "--pause",
        "6",
        "--retries",
        "2",
    ]
    for name, content in config_files.items():
        (tmp_path / name).write_text(json.dumps(content))
        cli_args += [f"--{name}", str(tmp_path / name)]
    monkeypatch.setattr(cli, "http_sender", lambda *args: args)
    cli_args += ["sales_a", "--numbers", "B1"]
    captured = capture_job_parameters(monkeypatch, "post_replay_list", *cli_args)
    assert captured["sender"] == (
        {"bill": "https://books.invalid/?org=1"},
        config_files["credentials"],
    )
    assert (captured["pace"], captured["numbers"]) == (
        RateLimit(pause=6, retries=2),
        ["B1"],
    )
    assert [layout.name for layout in captured["layouts"]] == ["own", "sales_a"]
    assert captured["accounts"].tax_ids == {5: "five"}


def test_dry_run_is_logged(spark, monkeypatch, no_data, tmp_path, caplog):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["post_documents", no_data, "--output-dir", str(tmp_path)])
    assert "rehearsal" in caplog.text


def test_reports_option_selects_daily_reports(monkeypatch):
    captured = capture_job_parameters(
        monkeypatch, "daily_report_run", "--reports", "repeat_acute_chronic"
    )
    assert list(captured["reports"]) == ["repeat_acute_chronic"]


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)
