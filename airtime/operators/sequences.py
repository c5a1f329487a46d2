"""Skew-tolerant row numbering and lag for groups that may be too large for one task.

A window sorts each group in a single task. These operators range-partition large groups into
slices, run the window per slice, and combine the results using a one-row summary of each slice.
The range boundaries come from a random sample, as in a range-partitioned sort. They only affect
load balancing: every row is processed, and the result is the same for any boundaries.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions import ColumnOrName
from airtime.operators.ranking import group_window
from airtime.session import checkpoint_with_aggregate

# The initial sample takes one row in 10,000, so groups of a few thousand rows are rarely split.
DRAW_RATE = 1e-4
SAMPLES_PER_PARTITION = 8
MIN_SAMPLES = 256
MAX_SAMPLES = 16_384
LARGE_GROUP_SAMPLE_THRESHOLD = 3

COPIES_PER_CHUNK = 100_000

_IS_ON_BOUNDARY = "_slice % 2 = 1"


class _RangeBoundaries(NamedTuple):
    """A table of sorted range boundaries per large group, and the length of the longest list."""

    table: DataFrame
    longest: int


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_column: str,
    *,
    draw_from: DataFrame | None = None,
) -> DataFrame:
    """Add 1-based row numbers per group, ascending by `order_by`, which must be unique per group.

    `draw_from` is an optional superset of `df` that is cheaper to sample for range boundaries, such
    as the table before deduplication.
    """
    boundaries = _sample_range_boundaries(
        _with_group_and_position(df if draw_from is None else draw_from, keys, order_by)
    )
    if boundaries is None:
        row_number = F.row_number().over(group_window(keys, order_by))
        return df.withColumn(output_column, row_number.cast("bigint"))

    keyed_df = _with_group_and_position(df, keys, order_by)
    sliced_df = _slice(keyed_df, boundaries, "left")
    slice_sizes_df = (
        _slice(keyed_df, boundaries, "inner").groupBy("_group", "_slice").count()
    )
    running_count = F.sum("count").over(Window.partitionBy("_group").orderBy("_slice"))
    offsets_df = slice_sizes_df.select(
        "_group", "_slice", (running_count - F.col("count")).alias("_offset")
    )
    row_number = F.row_number().over(group_window([*keys, "_slice"], order_by))
    return sliced_df.join(F.broadcast(offsets_df), ["_group", "_slice"], "left").select(
        *df.columns, (F.coalesce("_offset", F.lit(0)) + row_number).alias(output_column)
    )


def pair_consecutive_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *, repeats: bool = True
) -> DataFrame:
    """Pair each row with the previous row of its group, ascending by `order_by`.

    The result has the `keys`, the `order_by` columns and their previous values as `prev_<column>`.
    The first row of each group is dropped. If `repeats` is false, so are rows that equal the
    previous row.
    """
    keyed_df = _with_group_and_position(df.select(*keys, *order_by), keys, order_by)
    boundaries = _sample_range_boundaries(keyed_df)
    if boundaries is None:
        pairs_df = _pair_within_slices(keyed_df, keys, keys, order_by)
    else:
        non_boundary_df = _slice(keyed_df, boundaries, "left").filter(
            f"({_IS_ON_BOUNDARY}) IS NOT TRUE"
        )
        pairs_df = _pair_within_slices(
            non_boundary_df, keys, [*keys, "_slice"], order_by
        )
        pairs_df = pairs_df.unionByName(
            _pair_across_slices(_slice(keyed_df, boundaries, "inner"), keys, repeats)
        )
    if not repeats:
        pairs_df = pairs_df.filter(F.col("_position") != F.col("_previous"))
    prev_columns = (F.col("_previous")[name].alias(f"prev_{name}") for name in order_by)
    return pairs_df.select(*keys, "_position.*", *prev_columns)


def _with_group_and_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return df.withColumns({"_group": F.struct(*keys), "_position": F.struct(*order_by)})


def _sample_range_boundaries(keyed_df: DataFrame) -> _RangeBoundaries | None:
    """Sample range boundaries for the large groups, or return None if no group is large.

    The sample is capped at about MAX_SAMPLES positions regardless of input size, which bounds the
    number of boundaries and slice summaries. The boundaries are checkpointed so that every task
    and retry sees the same ones.
    """
    candidates_df = keyed_df.select("_group", "_position").sample(
        fraction=DRAW_RATE, seed=1
    )
    candidates_df, candidate_count = checkpoint_with_aggregate(
        candidates_df, F.count("*")
    )
    if candidate_count < LARGE_GROUP_SAMPLE_THRESHOLD:
        return None

    num_partitions = int(keyed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(
        max(SAMPLES_PER_PARTITION * num_partitions, MIN_SAMPLES), MAX_SAMPLES
    )
    large_groups_df = (
        candidates_df.sample(fraction=min(sample_size / candidate_count, 1.0), seed=2)
        .groupBy("_group")
        .agg(
            F.count("*").alias("draws"),
            F.sort_array(F.collect_set("_position")).alias("_cuts"),
        )
        .filter(f"draws >= {LARGE_GROUP_SAMPLE_THRESHOLD}")
    )
    boundaries_df, max_boundaries = checkpoint_with_aggregate(
        large_groups_df.drop("draws"), F.max(F.size("_cuts"))
    )
    return _RangeBoundaries(boundaries_df, max_boundaries) if max_boundaries else None


def _slice(keyed_df: DataFrame, boundaries: _RangeBoundaries, how: str) -> DataFrame:
    """Add a `_slice` index by binary search: even between boundaries and odd exactly on one.

    A heavily duplicated row is almost certain to be sampled, so it gets its own slice. Groups
    without boundaries get null with `how="left"` and are dropped with `how="inner"`.
    """
    search_df = keyed_df.join(F.broadcast(boundaries.table), "_group", how).withColumn(
        "_below", F.lit(0)
    )
    for bit in reversed(range(boundaries.longest.bit_length())):
        step_expr = f"if(get(_cuts, _below + {2**bit - 1}) < _position, {2**bit}, 0)"
        search_df = search_df.withColumn("_below", F.expr(f"_below + {step_expr}"))
    slice_expr = (
        "if(_cuts IS NULL, NULL, 2 * _below + int(get(_cuts, _below) <=> _position))"
    )
    # Exploding a one-element array blocks predicate pushdown, which would inline the search and
    # double the expression size at each step.
    sliced_df = search_df.withColumn("_slice", F.expr(f"explode(array({slice_expr}))"))
    return sliced_df.drop("_cuts", "_below")


def _pair_within_slices(
    df: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    window = group_window(partition_by, order_by)
    previous = F.struct(*(F.lag(name).over(window).alias(name) for name in order_by))
    pairs_df = df.select(
        *keys,
        F.struct(*order_by).alias("_position"),
        previous.alias("_previous"),
        F.row_number().over(window).alias("_place"),
    )
    return pairs_df.filter("_place > 1").drop("_place")


def _pair_across_slices(
    sliced_df: DataFrame, keys: Sequence[str], repeats: bool
) -> DataFrame:
    """Return pairs that span two slices and, if `repeats`, pairs of duplicate boundary rows."""
    summaries_df = sliced_df.groupBy(*keys, "_slice").agg(
        F.min("_position").alias("_position"),
        F.max("_position").alias("_last"),
        F.count("*").alias("_rows"),
    )
    previous = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_slice"))
    pairs_df = summaries_df.withColumn("_previous", previous)
    if repeats:
        stack_expr = (
            f"stack(2, _previous, 1L, _last, if({_IS_ON_BOUNDARY}, _rows - 1, 0))"
        )
        pair_counts_df = pairs_df.selectExpr(
            *keys, "_position", f"{stack_expr} AS (_previous, _times)"
        )
        pairs_df = _repeat_rows(pair_counts_df.filter("_times > 0"), "_times")
    return pairs_df.filter(F.col("_previous").isNotNull()).select(
        *keys, "_position", "_previous"
    )


def _repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row `count_column` times, chunking large counts to spread them across tasks."""
    chunk_starts = F.sequence(
        F.lit(1), F.col(count_column), F.lit(COPIES_PER_CHUNK).cast("bigint")
    )
    chunks_df = df.withColumn("_from", F.explode(chunk_starts))
    chunks_df = chunks_df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    chunk_indices = F.sequence(
        "_from", F.least(F.col(count_column), F.col("_from") + (COPIES_PER_CHUNK - 1))
    )
    return chunks_df.withColumn("_from", F.explode(chunk_indices)).drop(
        "_from", count_column
    )
