"""Streaming jobs for web traffic: daily sessions and the IP-to-postal-code cache."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.plans.locations.stability import select_pageview_locations
from airtime.plans.web.sessions import daily_sessions, report_date_column
from airtime.session import checkpoint
from airtime.sources.keyed import UpsertTable, AggregatingTable
from airtime.streaming.runs import FileStreamSource, StreamRun

SESSION_COLUMNS = (
    "activity_session_id segments_date created_time sfdc_advertiser_id calculated_source gclid "
    "zip_code"
).split()


def code_sightings(sightings: DataFrame) -> DataFrame:
    """Aggregate the first and last seen timestamps per IP address and postal code."""
    return sightings.groupBy("ip_address", "zip_code").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


def build_cache_entries(sightings: DataFrame) -> DataFrame:
    """Roll up `code_sightings` to each IP's latest postal code, time range and code count."""
    return sightings.groupBy("ip_address").agg(
        F.max(F.struct("last_seen", "zip_code"))["zip_code"].alias("zip_code"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("*").alias("distinct_zip_codes"),
    )


def stream_sessions_load(
    spark: SparkSession, *, arrivals: FileStreamSource, target: str | None = None
) -> DataFrame:
    """Upsert the latest report per session and day into a table partitioned by date."""
    run = StreamRun(spark, arrivals, target)
    keys = ["activity_session_id", "segments_date"]
    table = AggregatingTable(spark, run.table, keys, daily_sessions, ["segments_date"])
    reports = run.read("web_sessions").withColumn("segments_date", report_date_column())
    run.for_each_batch(reports, table.merge).awaitTermination()
    return table.read_or(run.nothing_like(reports)).select(*SESSION_COLUMNS)


def stream_ip_location_cache(
    spark: SparkSession, *, arrivals: FileStreamSource, target: str | None = None
) -> DataFrame:
    """Incrementally update the IP-to-postal-code cache from streaming page views.

    The cache is backed by a table of `code_sightings` results. This keeps the distinct count exact
    without storing all of a gateway's postal codes in one row, and makes batch replays idempotent.
    Each micro-batch writes only its own sightings and the cache entries for its own IP addresses.
    """
    run = StreamRun(spark, arrivals, target)
    keys = ["ip_address", "zip_code"]
    sightings = AggregatingTable(spark, f"{run.folder}/sightings", keys, code_sightings)
    cache = UpsertTable(spark, run.table, ["ip_address"])

    def upsert_batch(batch_df: DataFrame) -> None:
        updates = checkpoint(code_sightings(batch_df))
        sightings.merge(updates)
        cache.replace_by_key(
            build_cache_entries(sightings.read(updates.select("ip_address")))
        )

    view_time = F.col("view_time")
    views = select_pageview_locations(run.read("pageviews")).dropna(subset=["zip_code"])
    views = views.withColumns({"first_seen": view_time, "last_seen": view_time}).drop(
        "view_time"
    )
    run.for_each_batch(views, upsert_batch).awaitTermination()
    return (
        cache.read() if cache.exists() else build_cache_entries(run.nothing_like(views))
    )
