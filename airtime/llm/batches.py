"""Helpers for running NumPy on size-limited Arrow batches and flattened list arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default suits short rows. With whole documents it uses hundreds of megabytes of off-heap
    memory per task.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def apply_in_batches(
    function: Callable[[pa.Array], pa.Array],
    values: Column,
    result_type: str,
    slice_size: int = 1 << 19,
) -> Column:
    """Apply `function` to strings or lists in slices of about `slice_size` bytes or elements."""
    limit_arrow_batch_size(SparkSession.active())

    def apply(batch: pa.Array) -> pa.Array:
        is_list = pa.types.is_list(batch.type)
        lengths = pc.list_value_length(batch) if is_list else pc.binary_length(batch)
        results = [
            function(batch[rows])
            for rows in iter_slices(lengths.fill_null(0).to_numpy(), slice_size)
        ]
        return pa.concat_arrays(results)

    # The UDF is deterministic. Marking it nondeterministic stops the optimizer from duplicating the
    # call in every projection and filter that uses it.
    return F.arrow_udf(apply, result_type).asNondeterministic()(values)


def iter_slices(lengths: np.ndarray, slice_size: int) -> Iterator[slice]:
    """Yield consecutive row slices of total length at most `slice_size`, excluding the last row."""
    boundaries = np.flatnonzero(np.diff(offsets(lengths)[:-1] // slice_size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(lengths)])
    )


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the last list's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each pair of start and length."""
    range_offsets = offsets(lengths)
    return np.arange(range_offsets[-1]) + np.repeat(
        starts - range_offsets[:-1], lengths
    )


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and the lengths of Arrow lists, treating nulls as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths


def unflatten(elements: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Rebuild an Arrow list array from elements and list lengths. The inverse of `flatten`."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), elements)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with a bijective mixing function that has full avalanche."""
    # The multipliers and shifts come from the SplitMix64 generator.
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
