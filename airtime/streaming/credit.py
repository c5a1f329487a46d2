"""Attribute web sessions to national airings with a stream-stream join."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.times import floor_timestamp
from airtime.operators.columns import union_by_name
from airtime.operators.intervals import join_streaming_intervals
from airtime.operators.joins import MOST_BROADCAST_KEYS, STREAM_SALT_BUCKETS
from airtime.plans.attribution.credit import DECAY_PER_SECOND, credit_weight
from airtime.plans.attribution.windows import (
    ADVERTISER_KEY,
    NATIONAL_FILTER,
    RESPONSE_SECONDS,
    get_advertiser_creatives,
    select_airings,
)
from airtime.plans.locations.geos import in_countries
from airtime.session import checkpoint_with_aggregate
from airtime.sources.journal import Journal
from airtime.sources.tables import RawTables
from airtime.streaming.copies import deduplicate_within_batches
from airtime.streaming.history import HistoryTable
from airtime.streaming.runs import FileStreamSource, StreamRun

PAIR_KEY_COLUMNS = (
    "occurrence_id",
    "start_time",
    "activity_session_id",
    "session_timestamp",
)


def attribute_sessions_to_airings(
    airings: DataFrame,
    sessions: DataFrame,
    decay: float,
    *,
    where: Column | None = None,
    salts: int = 1,
) -> DataFrame:
    """Join each airing to the sessions in its attribution window and compute their credit weights.

    Pairs may be duplicated, because two versions of an airing can differ only in window length.
    """
    interval_columns = {"at": "second", "start": "start", "end": "end"}
    pairs = join_streaming_intervals(
        sessions,
        airings,
        [ADVERTISER_KEY],
        **interval_columns,
        where=where,
        salts=salts,
    )
    return pairs.select(
        "occurrence_id",
        F.timestamp_seconds("start").alias("start_time"),
        "activity_session_id",
        "session_timestamp",
        credit_weight(F.col("second") - F.col("start"), decay).alias("credit_weight"),
    )


def stream_airing_credit(
    spark: SparkSession,
    source: str,
    *,
    arrivals: FileStreamSource,
    target: str | None = None,
    lateness: str | None = None,
    decay: float = DECAY_PER_SECOND,
) -> DataFrame:
    """Append each matching airing-session pair exactly once, regardless of arrival order.

    The output is append-only, so every version of an airing or session counts. With a `lateness`
    such as `12 days`, rows are evicted from state once the watermark rules out further matches.
    With None, late rows are never dropped, so both streams are persisted to files under `target`.
    A stream cannot switch between these two modes on restart.
    """
    run = StreamRun(spark, arrivals, target)
    tables = RawTables(spark, source)
    creatives = run.snapshot(get_advertiser_creatives(tables), "creatives")
    max_window_seconds = _get_max_window(
        creatives, Journal(spark, f"{run.folder}/windows")
    )
    can_broadcast = creatives.count() <= MOST_BROADCAST_KEYS
    creatives = F.broadcast(creatives) if can_broadcast else creatives

    # AQE handles skew from frequently aired creatives, but only in stateless streams.
    salts = STREAM_SALT_BUCKETS if lateness and not can_broadcast else 1
    detections = run.read("detections")
    airings = select_airings(
        detections, tables["channels"], creatives, NATIONAL_FILTER, salts=salts
    )
    airings = deduplicate_within_batches(
        airings.select("occurrence_id", ADVERTISER_KEY, "start", "end")
    )
    sessions = deduplicate_within_batches(_prepare_sessions(run.read("web_sessions")))
    if lateness:
        return _attribute_with_stream_join(
            run, airings, sessions, max_window_seconds, lateness, decay
        )
    return _attribute_with_history_join(
        run, airings, sessions, max_window_seconds, decay
    )


def _prepare_sessions(raw_sessions: DataFrame) -> DataFrame:
    return raw_sessions.filter(
        in_countries() & F.col(ADVERTISER_KEY).isNotNull()
    ).select(
        "activity_session_id",
        ADVERTISER_KEY,
        floor_timestamp("created_time").alias("session_timestamp"),
        F.unix_seconds("created_time").alias("second"),
    )


def _attribute_with_stream_join(
    run: StreamRun,
    airings: DataFrame,
    sessions: DataFrame,
    max_window_seconds: int,
    lateness: str,
    decay: float,
) -> DataFrame:
    """Run a stateful stream-stream join, deduplicating both inputs first to avoid fan-out."""
    airings = airings.withColumn("start_time", F.timestamp_seconds("start"))
    airings = airings.withWatermark("start_time", lateness).dropDuplicates()
    sessions = sessions.withWatermark("session_timestamp", lateness).dropDuplicates()

    # The windows already imply this bound, but an explicit event-time range lets Spark evict state.
    max_end_time = F.col("start_time") + F.expr(
        f"INTERVAL {max_window_seconds} SECONDS"
    )
    in_time_range = F.col("session_timestamp").between(
        F.col("start_time"), max_end_time
    )
    pairs = attribute_sessions_to_airings(
        airings, sessions, decay, where=in_time_range, salts=STREAM_SALT_BUCKETS
    )
    run.append(pairs.dropDuplicates(list(PAIR_KEY_COLUMNS))).awaitTermination()
    return run.spark.read.schema(pairs.schema).parquet(run.table)


def _attribute_with_history_join(
    run: StreamRun,
    airings: DataFrame,
    sessions: DataFrame,
    max_window_seconds: int,
    decay: float,
) -> DataFrame:
    """Join each micro-batch's new rows to the stored rows within `max_window_seconds` of it."""
    events = union_by_name([airings, sessions])
    event_history = HistoryTable(run.spark, f"{run.folder}/seen", events.columns)
    credit_history = HistoryTable(run.spark, run.table, PAIR_KEY_COLUMNS)
    airing_start = F.col("start")
    session_time = F.col("second")

    def join_events(airing_events: DataFrame, session_events: DataFrame) -> DataFrame:
        airing_events = airing_events.filter(airing_start.isNotNull()).select(
            *airings.columns
        )
        session_events = session_events.filter(session_time.isNotNull()).select(
            *sessions.columns
        )
        return attribute_sessions_to_airings(airing_events, session_events, decay)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_time = F.coalesce(airing_start, session_time)
        batch_df, (min_time, max_time) = checkpoint_with_aggregate(
            batch_df, F.array(F.min(event_time), F.max(event_time))
        )
        if min_time is None:
            return
        bounds = min_time - max_window_seconds, max_time + max_window_seconds
        new_df, prior_df = event_history.add(
            batch_df,
            batch_id,
            airing_start.between(*bounds) | session_time.between(*bounds),
        )
        pairs = union_by_name(
            [
                join_events(new_df, union_by_name([new_df, prior_df])),
                join_events(prior_df, new_df),
            ]
        )
        credit_history.add(
            pairs, batch_id, F.unix_seconds("start_time").between(*bounds)
        )

    run.for_each_numbered_batch(events, process_batch).awaitTermination()
    return credit_history.read_or(
        run.nothing_like(attribute_sessions_to_airings(airings, sessions, decay))
    )


def _get_max_window(creatives: DataFrame, journal: Journal) -> int:
    """Return the longest window in seconds, including past runs whose airings may be in state."""
    current_max = (creatives.agg(F.max("ad_length")).first()[0] or 0) + RESPONSE_SECONDS
    previous_max = (journal.last() or {"seconds": 0})["seconds"]
    if current_max > previous_max:
        journal.add({"seconds": current_max})
    return max(current_max, previous_max)
