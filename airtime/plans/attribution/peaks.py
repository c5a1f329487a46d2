"""Estimate the lag between an airing and its peak web response."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.operators.distributions import kde_mode, build_histogram
from airtime.operators.joins import lookup_join
from airtime.plans.attribution.response import (
    WINDOW_RADIUS_SECONDS,
    join_sessions_around_airings,
)
from airtime.plans.attribution.windows import (
    START_KEY,
    get_national_airings,
    select_sessions,
    count_sessions_per_second,
)
from airtime.sources.tables import RawTables

GRID_POINTS = 1200
LAG_BINS = 30

# Prevents floating-point rounding from moving a value on a bin's lower edge into the previous bin.
_EDGE_TOLERANCE = 1e-9


def peak_lag(
    airings: DataFrame, sessions: DataFrame, grid_points: int = GRID_POINTS
) -> DataFrame:
    """Compute the session count and KDE mode of `time_diff` for each airing with nearby sessions.

    A sample holds one count per second, so it has at most 1,201 entries regardless of traffic.
    An advertiser's airings in the same second share a sample, so its peak is computed once.
    """
    starts = airings.select(*START_KEY).distinct()
    pairs = join_sessions_around_airings(starts, count_sessions_per_second(sessions))
    samples = pairs.groupBy(*START_KEY).agg(
        F.sum("sessions").alias("sessions"),
        F.sort_array(F.collect_list(F.struct("time_diff", "sessions"))).alias("sample"),
    )
    peaks = samples.withColumn(
        "peak_lag",
        kde_mode("sample", -WINDOW_RADIUS_SECONDS, WINDOW_RADIUS_SECONDS, grid_points),
    )
    return lookup_join(airings, peaks, START_KEY, "inner").select(
        "occurrence_id", "ad_length", "sessions", "peak_lag"
    )


def summarize_peak_lags(
    peaks: DataFrame, group_cols: Sequence[str], bins: int = LAG_BINS
) -> DataFrame:
    """Build a histogram of `peak_lag` over each group's range, with mean and standard deviation.

    A peak is a grid point or a whole second, so pre-aggregating equal peaks bounds the size of
    each window partition.
    """
    lag = F.col("peak_lag")
    count = F.col("count")
    window_spec = Window.partitionBy(*group_cols)
    min_lag = F.min(lag).over(window_spec)
    max_lag = F.max(lag).over(window_spec)
    airing_count = F.sum(count).over(window_spec)
    margin = F.when(min_lag == max_lag, 0.5).otherwise(0.0)
    lag_counts = (
        peaks.groupBy(*group_cols, lag)
        .count()
        .withColumns(
            {
                "airings": airing_count,
                "mean_lag": F.sum(lag * count).over(window_spec) / airing_count,
                "low": min_lag - margin,
                "width": ((max_lag + margin) - (min_lag - margin)) / bins,
            }
        )
    )
    sum_of_squares = F.sum(count * (lag - F.col("mean_lag")) ** 2).over(window_spec)
    lag_stats = lag_counts.withColumn(
        "stddev_lag", F.sqrt(F.try_divide(sum_of_squares, F.col("airings") - 1))
    )

    bin_no = F.floor((lag - F.col("low")) / F.col("width") + _EDGE_TOLERANCE)
    summary_cols = ["airings", "mean_lag", "stddev_lag"]
    return build_histogram(
        lag_stats, [*group_cols, *summary_cols, "width"], bin_no, count, bins
    ).select(
        *group_cols,
        "bin_no",
        F.col("bin_count").alias("bin_airings"),
        (F.col("bin_count") / (F.col("airings") * F.col("width"))).alias("density"),
        *summary_cols,
    )


def airing_peak_lag(spark: SparkSession, source: str) -> DataFrame:
    """Compute the seconds from each national airing's start to its peak web response."""
    tables = RawTables(spark, source)
    return peak_lag(
        get_national_airings(tables), select_sessions(tables["web_sessions"])
    )


def peak_lag_by_ad_length(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distribution of peak response lag for each ad length."""
    return summarize_peak_lags(airing_peak_lag(spark, source), ["ad_length"])
