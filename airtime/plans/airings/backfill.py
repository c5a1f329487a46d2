"""Backfill historical airings from the billing archive for periods no longer in the raw table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.times import month_ranges, to_utc_date, in_date_range
from airtime.operators.calendars import join_broadcast_calendar, broadcast_year_columns
from airtime.operators.columns import select_schema, add_audit_columns
from airtime.operators.joins import lookup_join
from airtime.operators.ranking import deduplicate
from airtime.plans.airings.lake import WEEK_COLUMNS, add_airing_periods
from airtime.sources.lake import LakeTable
from airtime.sources.schema_files import load_bundled_schema


def restore_airings(archive_df: DataFrame) -> DataFrame:
    """Return the latest non-clone archive record for each occurrence and month.

    The archived channel and market are preserved because the current channel table may no longer
    reflect a broadcaster's values at the time of the airing.
    """
    month = F.trunc(to_utc_date("date_time"), "month")
    order_by = [
        F.desc("date_time"),
        F.desc("last_audit_id"),
        "affiliate",
        "callsign",
        "dma_id",
    ]
    originals_df = archive_df.filter(F.col("clone_of").isNull()).drop("clone_of")
    originals_df = originals_df.withColumns(
        {
            "segments_month": month,
            "clone_seq": F.lit(0),
            "source_encoding_id": F.col("encoding_id"),
        }
    )
    return deduplicate(originals_df, ["occurrence_id", "segments_month"], order_by)


def backfill_detections(
    archive_df: DataFrame,
    target: str,
    *,
    days: tuple[date, date] | None = None,
    catalogue: DataFrame | None = None,
    weeks: DataFrame | None = None,
) -> DataFrame:
    """Backfill the table at `target` from the archive, using the declared airings schema.

    Overwrites the partition of every month in the archive or, if given, of the months that overlap
    the half-open range `days`. `catalogue` and the broadcast calendar `weeks` supply the columns
    missing from the archive; if they are omitted, those columns are null.
    """
    months = month_ranges(*days) if days else []
    if days and not months:
        raise ValueError(f"the range {days} holds no day")
    if months:
        archive_df = archive_df.filter(
            in_date_range("date_time", months[0][0], months[-1][1])
        )

    airings_df = restore_airings(archive_df)
    if catalogue is not None:
        airings_df = lookup_join(airings_df, catalogue, "encoding_id")
    if weeks is not None:
        airings_df = join_broadcast_calendar(
            airings_df, "date_time", weeks, WEEK_COLUMNS, how="left"
        )
        airings_df = airings_df.withColumns(broadcast_year_columns())
    output_df = add_audit_columns(add_airing_periods(airings_df), "billing")

    lake_table = LakeTable(
        archive_df.sparkSession,
        target,
        ["year", "month"],
        sort_by=["segments_date", "occurrence_id"],
    )
    lake_table.replace_periods(
        select_schema(output_df, load_bundled_schema("airings"), allow_missing=True),
        [(month_start.year, month_start.month) for month_start, _ in months],
    )
    return lake_table.read()
