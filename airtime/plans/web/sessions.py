"""Deduplicate web session reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.times import (
    date_segments,
    floor_timestamp,
    format_timestamp,
    to_utc_date,
    week_within_month,
)
from airtime.sources.tables import RawTables

# Sort order for deduplication: keep the latest report, breaking ties by the greatest value in each
# subsequent column. Nulls sort lowest.
REPORT_ORDER_COLUMNS = (
    "created_time sfdc_advertiser_id calculated_source url gclid ip_address zip_code "
    "neustar_dma_id neustar_country neustar_state lat lon device_type is_bot"
).split()


def get_latest_reports(
    reports: DataFrame,
    columns: Sequence[str] = tuple(REPORT_ORDER_COLUMNS[1:]),
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the latest report for each session, optionally also grouped by the `per` columns.

    The result contains the grouping keys, `created_time`, `session_timestamp` truncated to seconds,
    the requested `columns` of that report, and a `reports` count. Tie-breakers after the last
    requested column cannot affect the result, so they are neither read nor shuffled.
    """
    order_cols = REPORT_ORDER_COLUMNS[
        : max(map(REPORT_ORDER_COLUMNS.index, ["created_time", *columns])) + 1
    ]
    keys = ["activity_session_id", *per]
    latest_df = reports.groupBy(*keys).agg(
        F.max(F.struct(*order_cols)).alias("report"), F.count("*").alias("reports")
    )
    return latest_df.select(
        *keys,
        "report.created_time",
        floor_timestamp("report.created_time").alias("session_timestamp"),
        *(f"report.{name}" for name in columns),
        "reports",
    )


def report_date_column() -> Column:
    """Return the UTC date of a report's `created_time`."""
    return to_utc_date("created_time")


def daily_sessions(reports: DataFrame) -> DataFrame:
    """Return the latest full report for each session and UTC date (`segments_date`)."""
    dated_df = reports.withColumn("segments_date", report_date_column())
    return get_latest_reports(dated_df, per=["segments_date"]).drop("reports")


def session_latest(spark: SparkSession, source: str) -> DataFrame:
    """Return each session's latest report across all dates, along with its report count."""
    columns = (
        "sfdc_advertiser_id calculated_source url gclid neustar_country neustar_dma_id "
        "device_type is_bot"
    ).split()
    return get_latest_reports(RawTables(spark, source)["web_sessions"], columns).drop(
        "created_time"
    )


def session_date_segments(spark: SparkSession, source: str) -> DataFrame:
    """Return the reporting periods and labels for each distinct session and report timestamp."""
    timestamps_df = RawTables(spark, source)["web_sessions"].select(
        "activity_session_id", "created_time"
    )
    return timestamps_df.distinct().withColumns(
        {
            **date_segments(report_date_column()),
            "week_within_month": week_within_month(report_date_column()),
            "timestamp_text": format_timestamp("created_time"),
        }
    )
