"""Streaming job that emits offline conversions as phone calls arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.text import is_valid_id
from airtime.functions.times import floor_timestamp, format_timestamp, to_utc_date
from airtime.operators.joins import lookup_join, anti_join
from airtime.plans.search.clicks import filter_managed_clicks
from airtime.plans.search.conversions import CLICK_LIFETIME_DAYS, MIN_CALL_SECONDS
from airtime.sources.lake import LakeTable
from airtime.sources.tables import RawTables
from airtime.streaming.copies import deduplicate_within_batches
from airtime.streaming.runs import FileStreamSource, StreamRun

OUTBOX_COLUMNS = ("call_id", "customer_id", "gclid", "conversion_date_time")


def filter_long_calls(calls: DataFrame, lateness: str | None) -> DataFrame:
    """Filter a stream to calls that are long enough to convert and arrive within `lateness`."""
    is_long = (F.col("duration") >= MIN_CALL_SECONDS) & F.col(
        "start_time_utc"
    ).isNotNull()
    valid_calls = calls.filter(is_long & is_valid_id("gclid")).select(
        "call_id", "gclid", floor_timestamp("start_time_utc").alias("called_at")
    )
    if lateness:
        valid_calls = (
            deduplicate_within_batches(valid_calls)
            .withWatermark("called_at", lateness)
            .dropDuplicates()
        )
    return valid_calls.withColumn("call_date", to_utc_date("called_at"))


def match_calls_to_clicks(calls: DataFrame, click_days: DataFrame) -> DataFrame:
    """Join calls from `filter_long_calls` to recent clicks, with one row per call and account."""
    is_recent = F.datediff("call_date", "segments_date").between(
        0, CLICK_LIFETIME_DAYS - 1
    )
    matched_df = lookup_join(click_days, calls, "gclid", "inner", where=is_recent)
    conversions = matched_df.withColumn(
        "conversion_date_time", format_timestamp("called_at", "offset")
    )
    return conversions.select(*OUTBOX_COLUMNS, "call_date").distinct()


def stream_call_conversions(
    spark: SparkSession,
    source: str,
    *,
    arrivals: FileStreamSource,
    target: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Append each qualifying call that follows a managed click to an outbox table, exactly once.

    Each micro-batch reads only the clicks in the 90-day lookback window of its calls, and only the
    outbox partitions for its call dates. With a `lateness` such as `12 days`, older calls are
    dropped. With None, late calls are never dropped and the stream is stateless.
    """
    run = StreamRun(spark, arrivals, target)
    tables = RawTables(spark, source)
    clicks = filter_managed_clicks(tables["ad_reports"], tables["crm_records"]).select(
        "customer_id", F.col("click_view_gclid").alias("gclid"), "segments_date"
    )
    clicks = clicks.filter(is_valid_id("gclid")).distinct()
    month = F.trunc("segments_date", "month")
    click_days = run.snapshot(clicks.withColumn("month", month), "clicks", ["month"])
    outbox = LakeTable(spark, run.table, ["call_date"])

    def append_conversions(batch_df: DataFrame) -> None:
        calls, partitions = outbox.stage(batch_df.distinct())
        if partitions:
            min_date, max_date = calls.agg(
                F.min("call_date"), F.max("call_date")
            ).first()
            min_month = F.trunc(
                F.date_sub(F.lit(min_date), CLICK_LIFETIME_DAYS), "month"
            )
            conversions = match_calls_to_clicks(
                calls, click_days.filter(F.col("month").between(min_month, max_date))
            )
            if outbox.exists():
                conversions = anti_join(
                    conversions, outbox.read(partitions), OUTBOX_COLUMNS
                )
            outbox.append(conversions)

    calls_stream = filter_long_calls(run.read("phone_calls"), lateness)
    run.for_each_batch(calls_stream, append_conversions).awaitTermination()
    empty_df = match_calls_to_clicks(run.nothing_like(calls_stream), click_days)
    return outbox.read_or(empty_df).select(*OUTBOX_COLUMNS)
