"""Statistics over pre-aggregated value counts, so cost does not depend on a group's row count."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions import ColumnOrName, as_column

# Log densities within this tolerance of the maximum are treated as ties.
PEAK_TOLERANCE = 1e-9
COARSE_STRIDE = 16

# Samples of equal length are vectorized together, in chunks that fit in the CPU cache.
VALUES_PER_CHUNK = 2048


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate to the mean of `value`, using `weight` as each value's frequency."""
    return F.sum(as_column(value).cast("double") * as_column(weight)) / F.sum(weight)


def weighted_stddev(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate to the frequency-weighted sample standard deviation; null for one observation.

    Uses sums of squares, which are exact for integers. Center non-integer values first to avoid
    precision loss.
    """
    value = as_column(value).cast("double")
    count = F.sum(weight)
    total = F.sum(value * as_column(weight))
    sum_sq_deviations = F.sum(value * value * as_column(weight)) - total * (
        total / count
    )
    return F.when(
        count > 1, F.sqrt(F.greatest(sum_sq_deviations, F.lit(0.0)) / (count - 1))
    )


def build_histogram(
    df: DataFrame,
    keys: Sequence[str],
    bin_no: Column,
    weight: ColumnOrName,
    num_bins: int,
) -> DataFrame:
    """Return `bin_no`, `bin_count` and `group_count` for each group's bins, including empty ones.

    `bin_no` is zero-based. The last bin includes its upper bound.
    """
    bin_no = F.least(bin_no, F.lit(num_bins - 1)).cast("int").alias("bin_no")
    bin_counts_df = df.groupBy(*keys, bin_no).agg(F.sum(weight).alias("bin_count"))
    groups_df = bin_counts_df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("bin_no", "bin_count"))).alias(
            "counts"
        ),
        F.sum("bin_count").alias("group_count"),
    )
    all_bins_df = groups_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    )
    bin_count = F.coalesce(F.try_element_at("counts", "bin_no"), F.lit(0))
    return all_bins_df.select(
        *keys, "bin_no", bin_count.alias("bin_count"), "group_count"
    )


def scale_min_max(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add `output_col` as `input_col` min-max scaled to [0, 1], or 0 if all values are equal."""
    bounds = F.struct(F.min(input_col).alias("low"), F.max(input_col).alias("high"))
    low = F.col("_extremes.low")
    high = F.col("_extremes.high")
    scaled = F.when(high == low, 0.0).otherwise((F.col(input_col) - low) / (high - low))
    with_bounds_df = df.withColumn("_extremes", df.select(bounds).scalar())
    return with_bounds_df.withColumn(output_col, scaled).drop("_extremes")


def kde_mode(
    value_counts: ColumnOrName, low: float, high: float, num_points: int
) -> Column:
    """Return the mode of a Gaussian kernel density estimate over an array of (value, count) structs.

    The bandwidth follows Scott's rule. The mode is the first maximum on a grid of `num_points`
    evenly spaced points from `low` to `high`. A sample with one distinct value returns that value.
    """
    grid = low + np.arange(num_points) * (high - low) / (num_points - 1)

    @F.arrow_udf("double")
    def kde_mode_udf(samples: pa.Array) -> pa.Array:
        values, counts = (
            array.to_numpy().astype(float) for array in samples.flatten().flatten()
        )
        lengths = samples.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        modes = np.empty(len(lengths))
        for length in np.unique(lengths):
            sample_idx = np.flatnonzero(lengths == length)
            for chunk in np.array_split(
                sample_idx, -(-len(sample_idx) * length // VALUES_PER_CHUNK)
            ):
                value_idx = offsets[chunk, None] + np.arange(length)
                modes[chunk] = _find_kde_modes(
                    values[value_idx], counts[value_idx], grid
                )
        return pa.array(modes)

    return kde_mode_udf(value_counts)


def _find_kde_modes(
    values: np.ndarray, counts: np.ndarray, grid: np.ndarray
) -> np.ndarray:
    """Find the KDE mode of each row's sample using a coarse-to-fine grid search.

    Between two points a distance d apart, the log density of a Gaussian mixture exceeds the higher
    endpoint by at most d^2 / (8 bandwidth^2), so the coarse pass never prunes the true peak.
    """
    if values.shape[1] == 1 or not len(values):
        return values[:, 0]
    sample_size = counts.sum(axis=1)
    deviations = values - np.average(values, axis=1, weights=counts, keepdims=True)
    two_bandwidth_sq = (
        2 * (counts * deviations**2).sum(axis=1) / (sample_size - 1) * sample_size**-0.4
    )

    def log_density(row_idx: np.ndarray, grid_idx: np.ndarray) -> np.ndarray:
        exponents = (
            values[row_idx, :, None] - grid.take(grid_idx, mode="clip")[..., None, :]
        )
        exponents *= exponents
        exponents *= -1 / two_bandwidth_sq[row_idx, None, None]
        max_exponent = exponents.max(axis=1)
        exponents -= max_exponent[:, None, :]
        kernels = np.exp(exponents, out=exponents)
        return max_exponent + np.log(np.einsum("rv,rvp->rp", counts[row_idx], kernels))

    all_rows = np.arange(len(values))
    coarse_density = log_density(
        all_rows, np.arange(0, len(grid) + COARSE_STRIDE, COARSE_STRIDE)
    )
    error_bound = (COARSE_STRIDE * (grid[1] - grid[0])) ** 2 / (
        4 * two_bandwidth_sq
    ) + 2 * PEAK_TOLERANCE
    is_candidate = coarse_density >= (coarse_density.max(axis=1) - error_bound)[:, None]
    row_idx, segment_idx = np.nonzero(is_candidate[:, :-1] | is_candidate[:, 1:])

    grid_idx = segment_idx[:, None] * COARSE_STRIDE + np.arange(COARSE_STRIDE)
    fine_density = log_density(row_idx, grid_idx)
    row_offsets = np.searchsorted(row_idx, all_rows)
    max_density = np.maximum.reduceat(fine_density.max(axis=1), row_offsets)
    peak_idx = np.where(
        fine_density >= max_density[row_idx, None] - PEAK_TOLERANCE, grid_idx, len(grid)
    )
    return grid[np.minimum.reduceat(peak_idx.min(axis=1), row_offsets)]
