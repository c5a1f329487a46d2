"""Load web sessions into the data lake and query them through an external table."""

import logging
import uuid
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.times import date_segments, date_partition_columns, in_date_range
from airtime.operators.calendars import join_broadcast_calendar, broadcast_year_columns
from airtime.operators.columns import add_audit_columns
from airtime.operators.counting import RowCounter
from airtime.plans.locations.geos import attach_geo
from airtime.plans.web.sessions import daily_sessions, report_date_column
from airtime.session import resolve_output_dir
from airtime.sources.catalog import (
    refresh_external_table,
    register_external_table,
    run_sql,
)
from airtime.sources.lake import Replica, LakeTable, publish
from airtime.sources.tables import RawTables

log = logging.getLogger(__name__)

MEDIA_TYPE = "DIGITAL"
DAY_PARTITION_COLUMNS = ("year", "month", "day")

RESULT_COLUMNS = (
    "activity_session_id segments_date session_timestamp sfdc_advertiser_id calculated_source "
    "gclid bcw_index bcm_index geo_location geo_type geo_city geo_state geo_neustar_id "
    "week_within_month segments_media"
).split()

SESSIONS_BY_DAY_AND_DEVICE_SQL = """
    SELECT make_date(year, month, day) AS segments_date,
           coalesce(device_type, 'unknown') AS device_type,
           count(*) AS row_count,
           count(DISTINCT activity_session_id) AS sessions,
           count_if(is_bot) AS bot_rows
    FROM IDENTIFIER(:sessions)
    WHERE year = :year AND month = :month
    GROUP BY ALL
"""


def enrich_sessions(
    sessions: DataFrame, weeks: DataFrame, geos: DataFrame
) -> DataFrame:
    """Add broadcast week, geo and reporting period columns to the output of `daily_sessions`.

    Sessions outside the broadcast calendar are dropped.
    """
    week_cols = ("bcw_id", "bcw_index", "bcm_index", "bcw_start_date", "bcw_end_date")
    joined_df = attach_geo(
        join_broadcast_calendar(sessions, "created_time", weeks, week_cols), geos
    )
    return joined_df.withColumns(
        {
            **broadcast_year_columns(),
            **date_segments("segments_date"),
            "segments_media": F.lit(MEDIA_TYPE),
        }
    )


def sessions_lake_load(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    optional_targets: Sequence[str] = (),
    start: date | None = None,
    end: date | None = None,
    schema_folder: str | None = None,
) -> DataFrame:
    """Publish one row per session and day, overwriting the daily partitions in [`start`, `end`)."""
    tables = RawTables(spark, source, verify=True, schema_folder=schema_folder)
    reports = tables["web_sessions"].filter(in_date_range("created_time", start, end))
    lake = LakeTable(
        spark,
        resolve_output_dir(spark, target, "sessions"),
        DAY_PARTITION_COLUMNS,
        sort_by=["created_time"],
    )
    input_counter = RowCounter()
    output_counter = RowCounter()
    sessions = lake.cluster(
        daily_sessions(reports).withColumns(date_partition_columns("segments_date"))
    )
    enriched_df = enrich_sessions(
        input_counter.watch(sessions), tables["broadcast_weeks"], tables["geos"]
    )

    days = (
        [start + timedelta(n) for n in range((end - start).days)]
        if start and end
        else []
    )
    publish(
        lake,
        add_audit_columns(output_counter.watch(enriched_df), "session"),
        [Replica(path, optional=True) for path in optional_targets],
        periods=[(day.year, day.month, day.day) for day in days],
        clustered=True,
    )
    log.info(
        "sessions: %s before the calendar match, %s after",
        input_counter.rows,
        output_counter.rows,
    )
    return lake.read().select(*RESULT_COLUMNS)


def external_table_query(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    table: str | None = None,
    year: int = 2024,
    month: int = 11,
) -> DataFrame:
    """Register all session reports as an external table and count one month by day and device.

    The table is registered first and its daily partitions are recovered after the write, as they
    would be after any subsequent load. Partition pruning limits the query to the requested month.
    """
    partition_exprs = {
        name: date_partition_columns(report_date_column())[name]
        for name in DAY_PARTITION_COLUMNS
    }
    reports = RawTables(spark, source)["web_sessions"].withColumns(partition_exprs)
    lake = LakeTable(
        spark,
        resolve_output_dir(spark, target, "session-reports"),
        DAY_PARTITION_COLUMNS,
    )
    table = table or f"session_reports_{uuid.uuid4().hex}"

    if not lake.exists():
        lake.append(reports.limit(0))
    if not spark.catalog.tableExists(table):
        register_external_table(table, lake)
    lake.replace_periods(reports)
    refresh_external_table(table, lake)
    parameters = {"sessions": table, "year": year, "month": month}
    return run_sql(spark, SESSIONS_BY_DAY_AND_DEVICE_SQL, parameters)
