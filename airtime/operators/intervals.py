"""Point-in-interval range joins that use time bucketing to avoid comparing all pairs.

Each interval is replicated to every bucket it overlaps and each point falls in one bucket, so an
equi-join on the keys and bucket finds each pair exactly once. Bucketing also spreads skewed keys
across partitions. All times are integer Unix epoch seconds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.operators.joins import STREAM_SALT_BUCKETS, lookup_join, salted_lookup_join

# Each interval uses the smallest width at which it spans at most about MAX_BUCKETS_PER_INTERVAL
# buckets, so an extremely long interval is not replicated millions of times.
BUCKET_WIDTHS = (2**9, 2**15, 2**21, 2**27)
MAX_BUCKETS_PER_INTERVAL = 64

# Streaming joins use the smallest width and take bucket IDs modulo this, wrapping every 24 days.
RING_BUCKETS = 2**12


def join_intervals(
    points_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    start: str,
    end: str,
    longest: int | None = None,
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join each point to the intervals with matching `keys` where `start <= at <= end`.

    Each point probes one bucket per width, up to the width needed for the `longest` interval. This
    is a single bucket unless an interval exceeds about nine hours. If `longest` is omitted, it is
    computed with an extra scan of the intervals. With `how="left_semi"`, a point is returned once
    for each bucket width at which it matches.
    """
    length = F.col(end) - F.col(start)
    max_length = (
        intervals_df.select(F.max(length)).scalar()
        if longest is None
        else F.lit(longest)
    )

    width = F.col("_width")
    buckets = F.sequence(F.floor(F.col(start) / width), F.floor(F.col(end) / width))
    exploded_df = (
        intervals_df.filter(length >= 0)
        .withColumn(
            "_width", F.get(F.lit(list(BUCKET_WIDTHS)), _bucket_width_index(length))
        )
        .withColumn("_bucket", F.explode(buckets))
    )
    widths = F.slice(F.lit(list(BUCKET_WIDTHS)), 1, _bucket_width_index(max_length) + 1)
    probe_df = points_df.withColumn("_width", F.explode(widths))
    probe_df = probe_df.withColumn("_bucket", F.floor(F.col(at) / width))

    in_interval = F.col(at).between(F.col(start), F.col(end))
    condition = in_interval if where is None else in_interval & where
    joined_df = lookup_join(
        probe_df, exploded_df, ["_bucket", "_width", *keys], how, where=condition
    )
    return joined_df.drop("_width", "_bucket")


def join_streaming_intervals(
    points_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    start: str,
    end: str,
    where: Column | None = None,
    salts: int = STREAM_SALT_BUCKETS,
) -> DataFrame:
    """Streaming variant of `join_intervals`, where points enter state before their intervals arrive.

    A point's bucket depends only on its own timestamp. Bucket IDs wrap modulo `RING_BUCKETS`, so an
    interval of any length is replicated at most once per bucket. Points in a bucket are salted
    across `salts` tasks. The stored state depends on `salts`, so it must not change across restarts.
    """
    start_bucket, end_bucket, point_bucket = (
        F.floor(F.col(name) / BUCKET_WIDTHS[0]) for name in (start, end, at)
    )
    bucket = F.explode(
        F.sequence(start_bucket, F.least(end_bucket, start_bucket + (RING_BUCKETS - 1)))
    )
    exploded_df = intervals_df.filter(F.col(start) <= F.col(end)).withColumn(
        "_bucket", bucket
    )
    exploded_df = exploded_df.withColumn(
        "_bucket", F.pmod("_bucket", F.lit(RING_BUCKETS))
    )
    probe_df = points_df.withColumn(
        "_bucket", F.pmod(point_bucket, F.lit(RING_BUCKETS))
    )

    in_interval = F.col(at).between(F.col(start), F.col(end))
    condition = in_interval if where is None else in_interval & where
    join_keys = ["_bucket", *keys]
    return salted_lookup_join(
        probe_df, exploded_df, join_keys, points_df.columns, salts, where=condition
    ).drop("_bucket")


def _bucket_width_index(length: Column) -> Column:
    return sum(
        (length > width * MAX_BUCKETS_PER_INTERVAL).cast("int")
        for width in BUCKET_WIDTHS[:-1]
    )
