"""Incremental daily load of airings into the lake."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime import settings
from airtime.functions.numbers import total
from airtime.functions.times import to_utc_date, in_date_range
from airtime.operators.calendars import get_incremental_load_range
from airtime.plans.airings.detections import get_latest_detections
from airtime.session import resolve_output_dir
from airtime.sources.journal import Journal
from airtime.sources.lake import LakeTable
from airtime.sources.tables import RawTables


def load_new_days(
    detections_df: DataFrame,
    output_dir: str,
    run_date: date,
    reload: bool = False,
    look_back: int = 0,
) -> LakeTable:
    """Upsert the airings dated after the last loaded day and before `run_date`.

    A correction that moves an airing into that range replaces its row in an earlier month. To pick
    up late-arriving data, set `look_back` to a number of days or `reload` the full source.

    A journal stored next to the table records each run's start date before the write and the
    completed months afterwards. If the previous run did not complete, the load restarts from that
    run's start date, because a partial write could include a later month but miss an earlier one.
    """
    spark = detections_df.sparkSession
    lake_table = LakeTable(
        spark,
        f"{output_dir}/airings",
        ["year", "month"],
        sort_by=["segments_date", "occurrence_id"],
    )
    journal = Journal(spark, f"{output_dir}/journal")

    last_run = journal.last() or {"run_no": 0, "state": "completed"}
    if last_run["state"] == "started":
        run_no = last_run["run_no"]
        start = last_run["start"] and date.fromisoformat(last_run["start"])
        end = max(run_date, date.fromisoformat(last_run["end"]))
    else:
        run_no = last_run["run_no"] + 1
        existing_df = lake_table.read() if lake_table.exists() else None
        start, end = get_incremental_load_range(
            existing_df, "segments_date", run_date, look_back
        )
    if reload:
        start = None

    run_metadata = {
        "run_no": run_no,
        "start": start and start.isoformat(),
        "end": end.isoformat(),
    }
    journal.add({**run_metadata, "state": "started"})
    day = to_utc_date("date_time")
    updates_df = get_latest_detections(
        detections_df.filter(in_date_range("date_time", start, end))
    ).withColumns(
        {
            "segments_date": day,
            "run_no": F.lit(run_no),
            "year": F.year(day),
            "month": F.month(day),
        }
    )
    has_days_to_load = start is None or start < end
    changed_partitions = (
        lake_table.replace_keys(updates_df, "occurrence_id") if has_days_to_load else ()
    )
    months = sorted(f"{year}-{month:0>2}" for year, month in changed_partitions)
    journal.add({**run_metadata, "state": "completed", "months": months})
    return lake_table


def detections_incremental_load(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    run_dates: Sequence[date] = settings.AIRING_LOAD_DATES,
    reload: bool = False,
    look_back: int = 0,
) -> DataFrame:
    """Run the incremental load once for each of `run_dates` and summarise the table by day."""
    if not run_dates:
        raise ValueError("at least one run date is needed")
    detections_df = RawTables(spark, source, verify=True)["detections"]
    output_dir = resolve_output_dir(spark, target, "daily-airings")
    for run_date in run_dates:
        lake_table = load_new_days(
            detections_df, output_dir, run_date, reload, look_back
        )
    return (
        lake_table.read()
        .groupBy("segments_date")
        .agg(
            F.count("*").alias("airings"),
            total("cost").alias("cost"),
            F.max("run_no").alias("run_no"),
        )
    )
