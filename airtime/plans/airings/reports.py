"""Airing reports, load reconciliation and load planning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.functions.numbers import total
from airtime.functions.times import to_utc_date
from airtime.operators.calendars import (
    join_broadcast_calendar,
    daily_counts,
    roll_up_periods,
    get_weeks_in_range,
)
from airtime.operators.columns import union_by_name
from airtime.operators.joins import flag_matches, lookup_join
from airtime.operators.ranking import select_min_per_key, top_k, top_k_per_group
from airtime.plans.airings.detections import (
    get_latest_detections,
    deduplicate_shows,
    get_airings_with_broadcast_week,
)
from airtime.plans.airings.lake import join_airings_to_catalogue, enrich_airings
from airtime.plans.catalogue.lake import build_encodings
from airtime.session import checkpoint
from airtime.sources.tables import RawTables

# Reconciliation classes for an airing's latest record, in evaluation order.
CURRENT_CLASSES = ("outside_calendar", "unknown_encoding", "unknown_channel", "clean")

# The timestamp column of each table that is loaded by period.
TIMESTAMP_COLUMN_BY_TABLE = {"detections": "date_time", "web_sessions": "created_time"}


def aired_encodings(spark: SparkSession, source: str) -> DataFrame:
    """Return airing and broadcaster counts and first and last air times per known encoding."""
    tables = RawTables(spark, source)
    airing_stats_df = (
        get_latest_detections(tables["detections"])
        .groupBy("encoding_id")
        .agg(
            F.count("*").alias("airings"),
            F.count_distinct("broadcaster_id").alias("broadcasters"),
            F.min("date_time").alias("first_aired"),
            F.max("date_time").alias("last_aired"),
        )
    )
    known_ids_df = tables["encodings"].select("encoding_id").distinct()
    return airing_stats_df.join(known_ids_df, "encoding_id", "left_semi")


def most_aired_encodings(
    spark: SparkSession, source: str, *, ranks: int = 100, offset: int = 0
) -> DataFrame:
    """Return one page of encodings ranked by airing count."""
    return top_k(
        aired_encodings(spark, source), ["-airings", "encoding_id"], ranks, offset
    )


def top_creatives_by_week(
    spark: SparkSession, source: str, *, ranks: int = 10, offset: int = 0
) -> DataFrame:
    """Return the most aired creatives per broadcast week, with their share of its airings."""
    airings_df = get_airings_with_broadcast_week(RawTables(spark, source)).filter(
        F.col("encoding_id").isNotNull()
    )
    counts_df = airings_df.groupBy("bcw_index", "encoding_id").agg(
        F.count("*").alias("airings")
    )
    weekly_totals_df = counts_df.groupBy("bcw_index").agg(
        F.sum("airings").alias("week_airings")
    )
    top_df = top_k_per_group(
        counts_df, ["bcw_index"], ["-airings", "encoding_id"], ranks, offset
    )
    share = (F.col("airings") / F.col("week_airings")).alias("week_share")
    return top_df.join(weekly_totals_df, "bcw_index").select(
        "bcw_index", "rank_no", "encoding_id", "airings", share
    )


def show_airing_report(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate airings, creatives, stations and ad seconds by advertiser, show and month.

    Clone copies are included. Airings are pre-aggregated by creative and station, so the two
    distinct counts and the show lookup never process a whole campaign's airings.
    """
    tables = RawTables(spark, source)
    keys = ["bcm_index", "sfdc_advertiser_id", "tv_show_id"]
    airings_df = enrich_airings(
        join_airings_to_catalogue(tables, build_encodings(tables)), tables
    )
    placements_df = airings_df.groupBy(*keys, "encoding_id", "callsign").agg(
        F.count("*").alias("airings"), total("length_in_seconds").alias("ad_seconds")
    )
    totals_df = placements_df.groupBy(*keys).agg(
        F.sum("airings").alias("airings"),
        F.count_distinct("encoding_id").alias("creatives"),
        F.count_distinct("callsign").alias("stations"),
        F.sum("ad_seconds").alias("ad_seconds"),
    )
    return lookup_join(
        totals_df, deduplicate_shows(tables["shows"]), "tv_show_id"
    ).select(
        *keys,
        "show_record_id",
        "show_name",
        "show_length",
        *totals_df.drop(*keys).columns,
    )


def airing_channels(spark: SparkSession, source: str) -> DataFrame:
    """Return one channel and market for each airing with a known broadcaster, for archiving."""
    tables = RawTables(spark, source)
    channel_columns = ["affiliate", "callsign", "dma_id"]
    channels_df = select_min_per_key(
        tables["channels"], ["broadcaster_id"], channel_columns
    )
    airings_df = get_latest_detections(tables["detections"]).select(
        "occurrence_id", "broadcaster_id"
    )
    return lookup_join(airings_df, channels_df, "broadcaster_id", "inner")


def detection_load_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile monthly raw row counts with per-class counts; evaluation fails on a mismatch."""
    tables = RawTables(spark, source)
    month = F.trunc(to_utc_date("date_time"), "month")
    raw_df = tables["detections"].withColumn("month_start", month)
    raw_counts_df = raw_df.groupBy("month_start").agg(F.count("*").alias("raw_rows"))

    classes = ("superseded", *CURRENT_CLASSES)
    totals_df = (
        union_by_name([raw_counts_df, _count_by_class(raw_df, tables)])
        .groupBy("month_start")
        .agg(*(total(name).alias(name) for name in ("raw_rows", *classes)))
    )
    counts_match = F.col("raw_rows") == sum(map(F.col, classes))
    error_message = F.concat(
        F.lit("the classes do not add up in month "), "month_start"
    )
    return totals_df.filter(F.assert_true(counts_match, error_message).isNull())


def load_period_plan(spark: SparkSession, source: str) -> DataFrame:
    """List the days, months and broadcast weeks to process when reloading airings or sessions."""
    tables = RawTables(spark, source)
    daily_counts_df = union_by_name(
        [
            daily_counts(tables[name], column).withColumn("source_table", F.lit(name))
            for name, column in TIMESTAMP_COLUMN_BY_TABLE.items()
        ]
    )
    daily_counts_df = checkpoint(daily_counts_df)
    keys = ["source_table"]
    periods_by_grain = {
        "day": roll_up_periods(daily_counts_df, "day", keys),
        "month": roll_up_periods(daily_counts_df, "month", keys),
        "week": get_weeks_in_range(daily_counts_df, tables["broadcast_weeks"], keys),
    }
    plan_df = union_by_name(
        [df.withColumn("grain", F.lit(grain)) for grain, df in periods_by_grain.items()]
    )
    return plan_df.select(
        "source_table", "grain", "period_start", "period_end", "row_count"
    )


def _count_by_class(raw_df: DataFrame, tables: RawTables) -> DataFrame:
    """Count rows by reconciliation class and month, independently of the monthly total.

    Each airing's records are pre-aggregated to one row per month, which bounds the size of the
    window that finds the month of its latest record.
    """
    record = F.struct("date_time", "last_audit_id", "encoding_id", "broadcaster_id")
    monthly_df = raw_df.groupBy("occurrence_id", "month_start").agg(
        F.max(record).alias("latest"), F.count("*").alias("writes")
    )
    latest_month = F.max("month_start").over(Window.partitionBy("occurrence_id"))
    is_current = (F.col("month_start") == latest_month).alias("is_current")
    records_df = monthly_df.select("month_start", "writes", "latest.*", is_current)
    records_df = join_broadcast_calendar(
        records_df, "date_time", tables["broadcast_weeks"], ["bcw_id"], how="left"
    )
    records_df = flag_matches(
        records_df, tables["channels"], "broadcaster_id", "has_channel"
    )
    has_week = F.col("bcw_id").isNotNull().alias("has_week")
    counts_df = records_df.groupBy(
        "month_start", "encoding_id", has_week, "has_channel"
    ).agg(F.sum("writes").alias("writes"), F.count_if("is_current").alias("current"))
    counts_df = flag_matches(
        counts_df, tables["encodings"], "encoding_id", "has_encoding"
    )

    record_class = (
        F.when(~F.col("has_week"), "outside_calendar")
        .when(~F.col("has_encoding"), "unknown_encoding")
        .when(~F.col("has_channel"), "unknown_channel")
        .otherwise("clean")
    )
    return counts_df.groupBy("month_start").agg(
        (F.sum("writes") - F.sum("current")).alias("superseded"),
        *(
            total("current", where=record_class == name).alias(name)
            for name in CURRENT_CLASSES
        ),
    )
