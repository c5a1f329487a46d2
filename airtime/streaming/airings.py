"""Streaming jobs that maintain the latest record per airing and hourly counts per market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.codes import id_bucket
from airtime.functions.times import format_month, to_utc_date
from airtime.operators.calendars import WEEK_COLUMNS, join_broadcast_calendar
from airtime.operators.joins import lookup_join
from airtime.plans.airings.detections import get_latest_detections, get_primary_channels
from airtime.sources.keyed import AggregatingTable
from airtime.sources.lake import LakeTable
from airtime.sources.tables import RawTables
from airtime.streaming.copies import deduplicate_within_batches
from airtime.streaming.runs import FileStreamSource, StreamRun

# Airings are partitioned by id range. Ids increase over time and a correction keeps its id, so
# upserts touch only a few recent partitions, even when they move an airing to another month.
IDS_PER_BLOCK = 10_000_000
NUM_BLOCK_PARTITIONS = 4096

AIRING_COLUMNS = (
    "occurrence_id encoding_id broadcaster_id date_time cost last_audit_id".split()
)


def count_hourly_airings(
    detections: DataFrame, markets: DataFrame, lateness: str | None
) -> DataFrame:
    """Aggregate a stream into the distinct airing count and last airing time per market and hour.

    Each detection is exploded into two rows: one for its airing id and one for its timestamp.
    Deduplicating these counts each airing once, while a correction within the hour can still
    advance `last_aired`.
    """
    detections = deduplicate_within_batches(
        detections.select("occurrence_id", "broadcaster_id", "date_time")
    )
    if lateness:
        detections = detections.withWatermark("date_time", lateness)
    id_and_time = F.create_map(
        F.lit(True), "occurrence_id", F.lit(False), F.unix_micros("date_time")
    )
    exploded_df = lookup_join(detections, markets, "broadcaster_id").select(
        F.coalesce("dma_id", F.lit("unknown")).alias("dma_id"),
        F.window("date_time", "1 hour").alias("hour"),
        F.explode(id_and_time).alias("is_airing", "mark"),
    )
    is_airing = F.col("is_airing")
    counts = (
        exploded_df.dropDuplicates()
        .groupBy("dma_id", "hour")
        .agg(
            F.count_if(is_airing).alias("airings"),
            F.timestamp_micros(F.max(F.when(~is_airing, F.col("mark")))).alias(
                "last_aired"
            ),
        )
    )
    hour_start = F.col("hour.start").alias("hour_start")
    return counts.select("dma_id", hour_start, "airings", "last_aired")


def stream_detections_upsert(
    spark: SparkSession,
    source: str,
    *,
    arrivals: FileStreamSource,
    target: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each airing, and return the airings that have a broadcast week.

    Airings outside the calendar are stored too, because they must still take precedence over an
    older version that arrives later.
    """
    run = StreamRun(spark, arrivals, target)
    weeks = RawTables(spark, source)["broadcast_weeks"]

    def get_latest_airings(versions_df: DataFrame) -> DataFrame:
        airings = get_latest_detections(versions_df.drop(*WEEK_COLUMNS))
        return join_broadcast_calendar(airings, "date_time", weeks, how="left")

    table = AggregatingTable(
        spark, run.table, ["occurrence_id"], get_latest_airings, ["id_block"]
    )
    id_block = F.pmod(
        id_bucket("occurrence_id", IDS_PER_BLOCK), F.lit(NUM_BLOCK_PARTITIONS)
    )
    detections = run.read("detections").withColumn("id_block", id_block)
    run.for_each_batch(detections, table.merge).awaitTermination()
    stored_df = table.read_or(run.nothing_like(detections))
    return stored_df.dropna(subset=["bcw_index"]).select(*AIRING_COLUMNS, *WEEK_COLUMNS)


def stream_hourly_airings(
    spark: SparkSession,
    source: str,
    *,
    arrivals: FileStreamSource,
    target: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Maintain airing counts per market and hour, in which a monitor outage shows up as a gap.

    With a `lateness` such as `21 days`, hours behind the watermark are finalized and evicted from
    state. With None, late rows are never dropped and state grows with the number of airings.
    """
    run = StreamRun(spark, arrivals, target)
    table = LakeTable(spark, run.table, ["month"], sort_by=["hour_start", "dma_id"])
    markets = get_primary_channels(RawTables(spark, source)["channels"]).select(
        "broadcaster_id", "dma_id"
    )
    counts = count_hourly_airings(run.read("detections"), markets, lateness)
    counts = counts.withColumn("month", format_month(to_utc_date("hour_start")))

    def get_latest_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("dma_id", "hour_start", "month").agg(
            F.max("airings").alias("airings"), F.max("last_aired").alias("last_aired")
        )

    def upsert_batch(batch_df: DataFrame) -> None:
        try:
            table.merge(batch_df.persist(), get_latest_counts)
        finally:
            batch_df.unpersist()

    run.for_each_batch(counts, upsert_batch, mode="update").awaitTermination()
    return table.read_or(run.nothing_like(counts)).drop("month")
