"""Detect airings whose response is confounded by the same advertiser airing again soon after."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.functions.times import epoch_to_date
from airtime.operators.intervals import join_intervals
from airtime.operators.joins import lookup_join
from airtime.plans.attribution.windows import ADVERTISER_KEY, get_national_airings
from airtime.session import checkpoint
from airtime.sources.tables import RawTables

OVERLAP_SECONDS = 300


def flag_overlaps(
    airings: DataFrame, horizon: int = OVERLAP_SECONDS, *, by_market: bool = False
) -> DataFrame:
    """Add two forward-looking flags for overlap with the same advertiser's other airings.

    `window_overlaps`: another airing starts inside this one's window, including its first second.
    `has_overlap`: another airing starts after this one, less than `horizon` seconds later.

    With `by_market`, two airings can overlap only if they share an audience: either is national, or
    both are in the same market. Only the next start matters, so no pairwise self-join is needed.
    """
    if by_market:
        with_next_start = _add_next_starts_by_market(airings)
    else:
        starts = airings.select(ADVERTISER_KEY, "start", F.lit(1).alias("_airs"))
        with_next_start = lookup_join(
            airings,
            _compute_next_starts(starts, [ADVERTISER_KEY]),
            ["start", ADVERTISER_KEY],
        )
    next_start = F.col("_next_start")
    false_lit = F.lit(False)
    window_overlaps = (F.col("_airs") > 1) | F.coalesce(
        next_start < F.col("end"), false_lit
    )
    return with_next_start.select(
        *airings.columns,
        window_overlaps.alias("window_overlaps"),
        F.coalesce(next_start < F.col("start") + horizon, false_lit).alias(
            "has_overlap"
        ),
    )


def overlap_details(airings: DataFrame) -> DataFrame:
    """List the advertiser's other airings that start in each airing's window, with gaps in minutes.

    Every airing matches its own window, so the inner join keeps airings without overlaps. The
    self-match is excluded when the list is collected.
    """
    candidates = airings.select(
        ADVERTISER_KEY,
        F.col("occurrence_id").alias("overlap_id"),
        F.col("start").alias("second"),
    )
    windows = airings.select(
        "occurrence_id", ADVERTISER_KEY, "start", (F.col("end") - 1).alias("last")
    )
    pairs = join_intervals(
        candidates, windows, [ADVERTISER_KEY], at="second", start="start", end="last"
    )

    overlap_struct = F.struct(
        (F.col("second") - F.col("start")).alias("seconds"), "overlap_id"
    )
    overlaps = F.collect_list(
        F.when(F.col("overlap_id") != F.col("occurrence_id"), overlap_struct)
    )
    grouped = pairs.groupBy("occurrence_id", ADVERTISER_KEY).agg(
        F.sort_array(overlaps).alias("others")
    )
    details = F.transform(
        "others",
        lambda overlap: F.struct(
            overlap["overlap_id"].alias("overlap_id"),
            (overlap["seconds"] / 60).alias("overlap_gap"),
        ),
    )
    return grouped.select(
        "occurrence_id",
        ADVERTISER_KEY,
        F.size("others").cast("bigint").alias("overlap_count"),
        details.alias("overlap_details"),
    )


def airing_overlap_flags(spark: SparkSession, source: str) -> DataFrame:
    """Return every national airing, flagged if the same advertiser aired again soon after."""
    return flag_overlaps(get_national_airings(RawTables(spark, source))).select(
        "occurrence_id", ADVERTISER_KEY, "start_time", "window_overlaps", "has_overlap"
    )


def airing_overlap_details(spark: SparkSession, source: str) -> DataFrame:
    """Return every national airing with the list of airings that overlap it."""
    return overlap_details(get_national_airings(RawTables(spark, source)))


def _add_next_starts_by_market(airings: DataFrame) -> DataFrame:
    """Add `_airs` and `_next_start`, computed over the airings that share each airing's audience.

    A national airing is looked up in the schedule of all airings. A local airing is looked up in
    its market's schedule and in the national one, where it has a zero-count placeholder row.
    """
    all_schedule = F.lit("all")
    national_schedule = F.lit("national")
    is_national = F.col("is_national")
    market = F.col("market_id").cast("string")
    local_schedule = F.when(~is_national, market)
    one = F.lit(1)
    entries = F.stack(
        F.lit(3),
        all_schedule,
        one,
        national_schedule,
        is_national.cast("int"),
        local_schedule,
        one,
    )
    schedules = airings.select(
        ADVERTISER_KEY, "start", entries.alias("_schedule", "_airs")
    )
    keys = [ADVERTISER_KEY, "_schedule"]
    next_starts = checkpoint(
        _compute_next_starts(schedules.dropna(subset=["_schedule"]), keys)
    )

    keyed_airings = airings.withColumn(
        "_schedule", F.coalesce(local_schedule, all_schedule)
    )
    keyed_airings = lookup_join(
        keyed_airings, next_starts, ["start", *keys]
    ).withColumn("_schedule", national_schedule)
    joined = lookup_join(
        keyed_airings, next_starts, ["start", *keys], where=~is_national, suffix="_too"
    )
    return joined.withColumns(
        {
            "_airs": F.col("_airs") + F.zeroifnull("_airs_too"),
            "_next_start": F.least("_next_start", "_next_start_too"),
        }
    )


def _compute_next_starts(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct start with its airing count, `_airs`, and the next start with airings.

    The next start is taken from the same day, falling back to the first start of a later day. This
    bounds the window partitions: one has at most a row per second of a day, the other a row per day.
    """

    def min_following(value: Column, order_col: str, *partition_cols: str) -> Column:
        window_spec = Window.partitionBy(*partition_cols, *keys).orderBy(
            F.desc(order_col)
        )
        return F.min(value).over(window_spec.rowsBetween(Window.unboundedPreceding, -1))

    starts = entries.groupBy(*keys, "start").agg(F.sum("_airs").alias("_airs"))
    starts = starts.withColumn("_day", epoch_to_date("start"))
    airing_start = F.when(F.col("_airs") > 0, F.col("start"))
    daily_starts = starts.groupBy(*keys, "_day").agg(
        F.min(airing_start).alias("_first")
    )
    daily_starts = daily_starts.withColumn(
        "_later", min_following(F.col("_first"), "_day")
    )
    next_start = F.coalesce(
        min_following(airing_start, "start", "_day"), "_later"
    ).alias("_next_start")
    return starts.join(daily_starts, ["_day", *keys]).select(
        *keys, "start", "_airs", next_start
    )
