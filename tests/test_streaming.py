"""Tests for streaming jobs across restarts, with late and duplicate input rows."""

import uuid
from collections.abc import Callable
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from airtime.sources.keyed import AggregatingTable
from airtime.sources.lake import LakeTable
from airtime.streaming.airings import stream_detections_upsert, stream_hourly_airings
from airtime.streaming.conversions import stream_call_conversions
from airtime.streaming.credit import stream_airing_credit
from airtime.streaming.runs import FileStreamSource
from airtime.streaming.sessions import stream_ip_location_cache, stream_sessions_load
from tests.build import (
    at,
    make_detection,
    make_single_advertiser_tables,
    record,
    report,
    write_parquet_file,
)
from tests.compare import count_rows_written, values

NOON = "2024-11-10 12:00"
SECONDS_PER_DAY = 86_400


@pytest.fixture
def restart(spark, tmp_path: Path) -> Callable[..., Callable[..., DataFrame]]:
    """Return a factory for runners that write new input rows and run a job until it catches up."""
    input_dir = tmp_path / "inbox"
    for table in ("detections", "web_sessions", "pageviews", "phone_calls"):
        (input_dir / table).mkdir(parents=True)
    default_options = {
        "arrivals": FileStreamSource(str(input_dir)),
        "target": str(tmp_path / "stream"),
    }

    def make_runner(
        job: Callable, *job_args: str, **options: object
    ) -> Callable[..., DataFrame]:
        def run(**rows_by_table: list[dict]) -> DataFrame:
            for table, rows in rows_by_table.items():
                write_parquet_file(
                    input_dir / table / f"{uuid.uuid4()}.parquet", table, rows
                )
            return job(spark, *job_args, **default_options | options)

        return run

    return make_runner


def test_upsert_keeps_latest_version_regardless_of_arrival_order(restart, source):
    run = restart(stream_detections_upsert, source())
    assert run().isEmpty()
    outside_calendar = make_detection(3, at("2030-01-01"))
    run(
        detections=[
            make_detection(1, at(NOON), "b"),
            make_detection(2, at(NOON)),
            outside_calendar,
        ]
    )
    moved_detection = make_detection(2, at(NOON, 40 * SECONDS_PER_DAY), "0")
    second_batch = [
        make_detection(1, at(NOON)),
        moved_detection,
        make_detection(3, at(NOON), "b"),
    ]
    stored_df = run(detections=second_batch)
    assert values(stored_df, "occurrence_id", "last_audit_id") == [(1, "b"), (2, "0")]


def test_batch_retry_after_post_write_failure_is_idempotent(restart, monkeypatch):
    run = restart(stream_sessions_load)
    run(web_sessions=[report("a", at(NOON, 1), gclid="kept")])
    original_merge = AggregatingTable.merge

    def merge_and_fail(*args: object) -> None:
        original_merge(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(AggregatingTable, "merge", merge_and_fail)
        run(
            web_sessions=[
                report("a", at(NOON)),
                report("a", at(NOON, SECONDS_PER_DAY), gclid="next day"),
            ]
        )
    assert values(run(), "gclid") == ["kept", "next day"]


def test_older_pageview_does_not_overwrite_cached_zip_code(restart):
    def make_pageview(seconds: int, zip_code: str) -> dict:
        location = {
            "ip_address": "192.0.2.1",
            "neustar_country": "us",
            "zip_code": zip_code,
        }
        return {"view_time": at(NOON, seconds), **location}

    run = restart(stream_ip_location_cache)
    assert run().isEmpty()
    run(pageviews=[make_pageview(5, "a 1"), make_pageview(9, "B")])
    cache_df = run(
        pageviews=[make_pageview(0, "C"), make_pageview(9, "A1"), make_pageview(9, "B")]
    )
    assert values(cache_df) == [("192.0.2.1", "B", at(NOON), at(NOON, 9), 3)]


def test_small_batch_writes_few_rows_regardless_of_table_size(
    restart, source, tmp_path
):
    def make_batch(ids: range, seconds: int) -> dict[str, list[dict]]:
        timestamps = {n: at(NOON, n % 12 * SECONDS_PER_DAY + seconds) for n in ids}
        location = {"neustar_country": "us", "zip_code": str(seconds)}
        return {
            "detections": [make_detection(n, ts) for n, ts in timestamps.items()],
            "web_sessions": [report(str(n), ts) for n, ts in timestamps.items()],
            "pageviews": [
                {"ip_address": str(n), "view_time": ts, **location}
                for n, ts in timestamps.items()
            ],
        }

    large_batch = make_batch(range(5000), 0)
    small_batch = make_batch(range(0, 5000, 499), 1)
    for table, job_and_args, tables_written in [
        ("detections", (stream_detections_upsert, source()), 1),
        ("web_sessions", (stream_sessions_load,), 1),
        ("pageviews", (stream_ip_location_cache,), 2),
    ]:
        run = restart(*job_and_args, target=str(tmp_path / table))
        run(**{table: large_batch[table]})
        rows_written = count_rows_written(
            tmp_path / table, partial(run, **{table: small_batch[table]})
        )
        assert rows_written == 11 * tables_written and run().count() == 5000


@pytest.mark.parametrize("length", ["10:00:00", "9999:00:00"])
def test_restart_with_longer_ad_still_matches_earlier_sessions(restart, source, length):
    sessions = [report("inside", at(NOON, 35_000)), report("before", at(NOON, -1))]
    restart(stream_airing_credit, source(**make_single_advertiser_tables()))(
        web_sessions=sessions
    )
    run = restart(stream_airing_credit, source(**make_single_advertiser_tables(length)))
    assert values(
        run(detections=[make_detection(1, at(NOON))]), "activity_session_id"
    ) == ["inside"]


def test_pairs_are_unchanged_when_creatives_exceed_broadcast_limit(
    restart, source, monkeypatch
):
    monkeypatch.setattr("airtime.streaming.credit.MOST_BROADCAST_KEYS", 0)
    run = restart(stream_airing_credit, source(**make_single_advertiser_tables()))
    airings = [make_detection(occurrence_id, at(NOON)) for occurrence_id in range(20)]
    pairs_df = run(detections=airings * 2, web_sessions=[report("a", at(NOON, 10))] * 3)
    assert values(pairs_df, "occurrence_id") == list(range(20))


def test_unbounded_lateness_stores_each_row_once_outside_state_store(
    spark, restart, source, tmp_path
):
    airings = [make_detection(1, at(NOON))] * 2
    session = report("a", at(NOON, 10))
    run = restart(stream_airing_credit, source(**make_single_advertiser_tables()))
    assert run().isEmpty()
    run(detections=airings, web_sessions=[session])
    assert not (tmp_path / "stream/checkpoint/state").exists()

    run = restart(
        stream_airing_credit, source(**make_single_advertiser_tables("10:00:00"))
    )
    pairs_df = run(
        detections=airings, web_sessions=[session, report("b", at(NOON, 900))]
    )
    assert values(pairs_df, "activity_session_id") == ["a", "b"]
    assert LakeTable(spark, str(tmp_path / "stream/seen")).read().count() == 4


def test_failure_after_writing_pairs_causes_no_loss_or_duplicates(
    restart, source, monkeypatch
):
    run = restart(stream_airing_credit, source(**make_single_advertiser_tables()))
    run(
        detections=[make_detection(1, at(NOON))],
        web_sessions=[report("a", at(NOON, 10))],
    )
    original_replace_periods = LakeTable.replace_periods

    def write_and_fail(table: LakeTable, df: DataFrame, **options: object) -> None:
        original_replace_periods(table, df, **options)
        if "credit_weight" in df.columns:
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(LakeTable, "replace_periods", write_and_fail)
        run(
            detections=[make_detection(2, at(NOON, 5))],
            web_sessions=[report("b", at(NOON, 20))],
        )
    pairs = values(run(), "occurrence_id", "activity_session_id")
    assert pairs == [(1, "a"), (1, "b"), (2, "a"), (2, "b")]


@pytest.mark.parametrize("lateness, at_noon", [(None, 2), ("1 day", 1)])
def test_hourly_counts_are_distinct_and_drop_late_rows_only_with_watermark(
    restart, source, lateness, at_noon
):
    run = restart(stream_hourly_airings, source(), lateness=lateness)
    run(detections=[make_detection(1, at(NOON, 10))])
    run(
        detections=[
            make_detection(1, at(NOON, 20), "b"),
            make_detection(2, at(NOON, 3 * SECONDS_PER_DAY)),
        ]
    )
    counts_df = run(detections=[make_detection(3, at(NOON))])
    assert values(counts_df) == [
        ("unknown", at(NOON), at_noon, at(NOON, 20)),
        ("unknown", at(NOON, 3 * SECONDS_PER_DAY), 1, at(NOON, 3 * SECONDS_PER_DAY)),
    ]


@pytest.mark.parametrize("lateness, latecomers", [(None, ["too late"]), ("1 day", [])])
def test_pair_is_credited_once_regardless_of_arrival_order(
    restart, source, lateness, latecomers
):
    run = restart(
        stream_airing_credit,
        source(**make_single_advertiser_tables()),
        lateness=lateness,
    )
    early_session = report("before its airing", at(NOON, 10))
    airing = make_detection(1, at(NOON))
    run(web_sessions=[early_session])
    run(detections=[airing, airing])
    sessions = [
        early_session,
        report("after its airing", at(NOON, 330)),
        report("x", at(NOON, 4 * SECONDS_PER_DAY)),
    ]
    run(
        detections=[airing, make_detection(2, at(NOON, 3 * SECONDS_PER_DAY))],
        web_sessions=sessions,
    )
    pairs_df = run(web_sessions=[report("too late", at(NOON, 20))])
    expected = ["after its airing", "before its airing", *latecomers]
    assert values(pairs_df, "activity_session_id") == expected


@pytest.mark.parametrize("lateness, latecomers", [(None, ["late"]), ("1 day", [])])
def test_call_conversion_is_emitted_once(restart, source, lateness, latecomers):
    def make_call(call_id: str, days: int, duration: int = 60) -> dict:
        start_time = at(NOON, days * SECONDS_PER_DAY)
        return {
            "call_id": call_id,
            "gclid": "g",
            "start_time_utc": start_time,
            "duration": duration,
        }

    click = {
        "report_type": "click",
        "customer_id": 1,
        "campaign_id": 1,
        "click_view_gclid": "g",
    }
    source_dir = source(
        ad_reports=[click | {"segments_date": date(2024, 11, day)} for day in (9, 10)],
        crm_records=[record("AD", "ad_account", ad_customer_id__c=1)],
    )
    run = restart(stream_call_conversions, source_dir, lateness=lateness)
    run(
        phone_calls=[
            make_call("in time", 89),
            make_call("expired", 90),
            make_call("short", 1, 59),
        ]
    )
    outbox_df = run(phone_calls=[make_call("in time", 89), make_call("late", 0)])
    assert values(outbox_df, "call_id") == ["in time", *latecomers]
