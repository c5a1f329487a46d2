"""Tests for the command-line interface."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from airtime.cli import build_parser, build_job_kwargs, main
from airtime.jobs import discover_jobs
from airtime.plans.invoicing.usage import InvoicePolicy
from airtime.sources.lake import LakeTable
from airtime.streaming.runs import FileStreamSource
from tests.compare import values


def parse_job_arguments(command_line: str) -> dict:
    options = build_parser().parse_args(command_line.split())
    return build_job_kwargs(options.job, options)


def test_parses_options_into_typed_arguments():
    arguments = parse_job_arguments(
        "invoice_usd_rates --source raw --quotes CAD=1.5 --run-date 2025-02-01"
    )
    assert arguments == {
        "source": "raw",
        "target": None,
        "quotes": {"CAD": 1.5},
        "policy": InvoicePolicy(date(2025, 2, 1)),
    }


def test_run_date_defaults_to_today():
    today = datetime.now(UTC).date()
    assert parse_job_arguments("detections_incremental_load --source raw")[
        "run_dates"
    ] >= [today]


def test_parses_flags_lists_and_senders():
    arguments = parse_job_arguments(
        "close_billing --source raw --target out --months 2024-10 2024-11 "
        "--no-weekly-invoice-run --sender builtins:print"
    )
    assert (
        arguments["months"] == ["2024-10", "2024-11"] and arguments["sender"] is print
    )
    assert [
        stage
        for stage, is_enabled in vars(arguments["stages"]).items()
        if not is_enabled
    ] == ["weekly_invoice_run"]


def test_streaming_job_requires_inbox_option():
    assert parse_job_arguments("stream_sessions_load --inbox new")[
        "arrivals"
    ] == FileStreamSource("new")
    with pytest.raises(SystemExit):
        parse_job_arguments("stream_sessions_load")


def test_every_job_has_help_and_is_listed_in_readme(capsys):
    parser = build_parser()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name in discover_jobs():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out
        assert f"`{name}`" in readme


def test_job_writes_result_to_output_path(spark, awkward, target, configure):
    configure({"spark.sql.session.timeZone": "UTC"})
    pagination_args = ["--ranks", "2", "--offset", "1"]
    main(
        [
            "top_creatives_by_week",
            "--source",
            awkward,
            *pagination_args,
            "--output",
            target,
        ]
    )
    assert set(values(LakeTable(spark, target).read(), "rank_no")) == {2, 3}
