"""Build airings from raw detections: deduplication, channel and week lookups, clone expansion."""

from collections.abc import Collection, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.numbers import null_to_zero
from airtime.functions.times import start_of_day
from airtime.operators.calendars import join_broadcast_calendar, broadcast_year_columns
from airtime.operators.cleaning import apply_defaults
from airtime.operators.columns import union_by_name
from airtime.operators.joins import lookup_join, anti_join
from airtime.operators.ranking import deduplicate
from airtime.operators.sequences import add_row_numbers
from airtime.plans.catalogue.encodings import (
    filter_encoded_versions,
    get_latest_versions,
)
from airtime.sources.tables import RawTables

# Market IDs: the default for channels without a market, the IDs treated as unassigned,
# and the upper bound for local markets.
NATIONAL_MARKET_ID = 808080
UNASSIGNED_MARKET_IDS = (999,)
MAX_LOCAL_MARKET_ID = 800000

SATELLITE_CARRIERS = ("DIRECTV", "DISH")

SOURCE_ENCODING_COLUMN = "source_encoding_id"

# Sentinel values for airings with no matching show or burst.
AIRING_DEFAULTS = {"tv_show_id": -10, "group_occurrence_id": -6}


def get_latest_detections(detections: DataFrame) -> DataFrame:
    """Return the latest detection for each airing by airing time, breaking ties by audit ID."""
    return deduplicate(
        detections, ["occurrence_id"], [F.desc("date_time"), F.desc("last_audit_id")]
    )


def get_latest_detections_between(
    detections: DataFrame, start: Column | None, end: Column | None
) -> DataFrame:
    """Return each airing's latest detection if it falls in [`start`, `end`). None means unbounded.

    Records before the range never supersede one inside it. Records after the range always do, so
    only their IDs are read.
    """
    airing_time = F.col("date_time")
    candidates = (
        detections if start is None else detections.filter(airing_time >= start)
    )
    if end is None:
        return get_latest_detections(candidates)
    later_detections = detections.filter(airing_time >= end)
    return anti_join(
        get_latest_detections(candidates.filter(airing_time < end)),
        later_detections,
        "occurrence_id",
    )


def get_latest_detections_by_date(
    detections: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Apply `get_latest_detections_between` to a half-open range of UTC dates."""
    return get_latest_detections_between(
        detections, *(day and F.lit(start_of_day(day)) for day in (start, end))
    )


def deduplicate_shows(shows: DataFrame) -> DataFrame:
    """Keep the record with the lowest ID for each `tv_show_id`, filling null lengths with 0."""
    column_renames = {
        "id": "show_record_id",
        "show_id": "tv_show_id",
        "length": "show_length",
    }
    return (
        deduplicate(shows, ["show_id"], ["id"])
        .fillna({"length": 0})
        .withColumnsRenamed(column_renames)
    )


def get_primary_channels(
    channels: DataFrame, unassigned_market_ids: Collection[int] = UNASSIGNED_MARKET_IDS
) -> DataFrame:
    """Return each broadcaster's lowest-ID channel, defaulting unassigned markets to national."""
    primary_channels = deduplicate(channels, ["broadcaster_id"], ["channel_id"]).drop(
        "channel_id"
    )
    defaults = {"neustar_id": NATIONAL_MARKET_ID, "dma_rank": 0}
    return apply_defaults(
        primary_channels, defaults, overrides={"neustar_id": unassigned_market_ids}
    )


def get_airings_with_broadcast_week(
    tables: RawTables, months: Sequence[Decimal] | None = None
) -> DataFrame:
    """Join the latest detections to their broadcast week and month, optionally filtered to `months`."""
    detections = tables["detections"]
    weeks = tables["broadcast_weeks"]
    if months is None:
        return join_broadcast_calendar(
            get_latest_detections(detections), "date_time", weeks
        )
    month_filter = F.col("bcm_index").isin(*months)
    bounds = (F.min("bcw_start_datetime_match"), F.max("bcw_end_datetime_match"))
    airings = get_latest_detections_between(
        detections,
        *(weeks.filter(month_filter).select(bound).scalar() for bound in bounds)
    )
    return join_broadcast_calendar(airings, "date_time", weeks).filter(month_filter)


def build_clone_mapping(encodings: DataFrame) -> DataFrame:
    """Map each `source_encoding_id` that is or has a clone to the `encoding_id`s sharing its airings.

    Each source maps to itself with `clone_seq` 0. Its direct clones are numbered from 1 in ID order.
    """
    versions = filter_encoded_versions(encodings).withColumnRenamed(
        "clone_of", SOURCE_ENCODING_COLUMN
    )
    is_clone = F.col(SOURCE_ENCODING_COLUMN).isNotNull()
    clones = add_row_numbers(
        get_latest_versions(versions)
        .filter(is_clone)
        .select(SOURCE_ENCODING_COLUMN, "encoding_id"),
        [SOURCE_ENCODING_COLUMN],
        ["encoding_id"],
        "clone_seq",
        draw_from=versions.filter(is_clone),
    )
    source_or_clone_id = F.explode(
        F.array(SOURCE_ENCODING_COLUMN, "encoding_id")
    ).alias("encoding_id")
    encoding_ids = versions.filter(is_clone).select(source_or_clone_id).distinct()
    clone_mapping = union_by_name(
        [clones, encoding_ids.withColumn(SOURCE_ENCODING_COLUMN, F.col("encoding_id"))]
    )
    return clone_mapping.withColumn("clone_seq", null_to_zero("clone_seq").cast("int"))


def expand_clones(airings: DataFrame, clone_mapping: DataFrame) -> DataFrame:
    """Expand each airing to one row per matching `clone_mapping` entry, adding that entry's columns.

    An airing with an unmapped, null or unknown encoding is kept as one row with `clone_seq` 0.
    """
    source_airings = airings.withColumnRenamed("encoding_id", SOURCE_ENCODING_COLUMN)
    expanded = lookup_join(
        source_airings, clone_mapping, SOURCE_ENCODING_COLUMN
    ).fillna({"clone_seq": 0})
    return expanded.withColumn(
        "encoding_id", F.coalesce("encoding_id", SOURCE_ENCODING_COLUMN)
    )


def detection_broadcast_weeks(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest detection for each airing with its broadcast week, month and year."""
    tables = RawTables(spark, source)
    airings = get_latest_detections(tables["detections"]).select(
        "occurrence_id", "encoding_id", "broadcaster_id", "date_time"
    )
    week_columns = ("bcw_id", "bcw_index", "bcm_index")
    airings_with_week = join_broadcast_calendar(
        airings, "date_time", tables["broadcast_weeks"], week_columns
    )
    return airings_with_week.withColumns(broadcast_year_columns())


def detection_clone_expansion(spark: SparkSession, source: str) -> DataFrame:
    """Return every airing, plus one row for each direct clone of the encoding that aired."""
    tables = RawTables(spark, source)
    clone_mapping = build_clone_mapping(tables["encodings"])
    return expand_clones(
        get_latest_detections(tables["detections"]), clone_mapping
    ).select(
        "occurrence_id",
        "clone_seq",
        "encoding_id",
        "source_encoding_id",
        "date_time",
        "broadcaster_id",
    )
