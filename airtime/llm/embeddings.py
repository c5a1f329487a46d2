"""Exact near-duplicate detection for embeddings, using tiled comparison along principal axes.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and
concentrates most of each vector's norm in its leading coordinates. Vectors are sorted along the
leading axes and split into tiles, and only tiles with nearby bounding boxes are compared. Dot
products between two tiles are accumulated a few dimensions at a time. The remainder of a dot
product is bounded by the product of the two suffix norms, so a vector is pruned as soon as none of
its similarities can reach the threshold.
"""

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.batches import (
    apply_in_batches,
    flatten,
    limit_arrow_batch_size,
    unflatten,
)
from airtime.llm.links import LINK_SUMMARY_SCHEMA, summarise_links, with_components
from airtime.operators.joins import lookup_join
from airtime.session import checkpoint, checkpoint_with_aggregate

# Number of leading dimensions used for tile bounding boxes, and for the first pruning step.
BOUNDING_BOX_DIMS = 3
PREFILTER_DIMS = 16

# Safety margin for the pruning bounds, far larger than any floating-point rounding error.
_TOLERANCE = 1e-6

_STRIP_ROWS = 512
_NUM_SALTS = 16
_MEMBER_COLUMNS = ("key", "first_id", "copies", "vector")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    *,
    within: str | None = None,
    tile_rows: int = 4096,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) whose cosine similarity is at least `threshold`.

    Returns, for each row, `vec_id`, `n_links` (the number of other rows linked to it),
    `component_id` (the minimum id in its connected component) and `kept` (whether that id is its
    own). Similarities are exact in double precision, with no false negatives. Vectors are compared
    only if they have the same dimension and the same value in the `within` column.

    A row has no links if its id or `within` value is null, or if its vector is null, empty, all
    zeros or contains a null or non-finite value. Rows with a duplicate id are each counted and
    returned, and share a component. Other columns are ignored.

    Identical vectors are deduplicated before comparison. Regardless of group size, a task holds two
    tiles of `tile_rows` vectors at a time and returns counts and a spanning forest, not all pairs.
    """
    limit_arrow_batch_size(embeddings.sparkSession)
    keyed = _add_blocking_keys(embeddings, F.col(within) if within else F.lit(""))
    distinct_vectors, dim = checkpoint_with_aggregate(
        keyed.filter(F.col("key").isNotNull())
        .groupBy("key", "block", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")),
        F.mode(F.size("vector"), deterministic=True),
    )
    axes = _compute_principal_axes(distinct_vectors, dim or 1)
    radius = (max(2 - 2 * threshold, 0) + _TOLERANCE) ** 0.5
    tiles = checkpoint(
        _build_tiles(distinct_vectors, axes, radius, tile_rows), release_shuffles=True
    )
    compare = partial(_compare_tile_pairs, axes=axes, threshold=threshold)
    link_summaries = _join_nearby_tiles(tiles, radius).mapInArrow(
        compare, LINK_SUMMARY_SCHEMA
    )
    return with_components(
        keyed.select("vec_id", "key"), "vec_id", distinct_vectors, link_summaries
    )


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of all `left`-`right` pairs with cosine similarity >= `threshold`.

    Candidates that survive pruning along `axes` are verified on the original vectors. If `axes` is
    empty, as for vectors of a non-standard dimension, all pairs are checked.
    """
    i, j = np.arange(len(left)), np.arange(len(right))
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    left_suffix_sq = np.ones(len(i))
    right_suffix_sq = np.ones(len(j))
    dot_products = 0.0
    start, stop = 0, PREFILTER_DIMS
    while start < len(axes) and len(i):
        a = left[i] @ axes[:, start:stop] / left_norms[i, None]
        b = right[j] @ axes[:, start:stop] / right_norms[j, None]
        dot_products = dot_products + a @ b.T
        left_suffix_sq = left_suffix_sq - (a * a).sum(axis=1)
        right_suffix_sq = right_suffix_sq - (b * b).sum(axis=1)
        residual_bound = np.outer(
            np.sqrt(left_suffix_sq.clip(0)), np.sqrt(right_suffix_sq.clip(0))
        )
        is_candidate = dot_products + residual_bound >= threshold - _TOLERANCE
        rows = is_candidate.any(axis=1)
        cols = is_candidate.any(axis=0)
        i = i[rows]
        left_suffix_sq = left_suffix_sq[rows]
        j = j[cols]
        right_suffix_sq = right_suffix_sq[cols]
        dot_products = dot_products[np.ix_(rows, cols)]
        start, stop = stop, 2 * stop
    cosines = left[i] @ right[j].T / np.outer(left_norms[i], right_norms[j])
    rows, cols = np.nonzero(cosines >= threshold)
    return i[rows], j[cols]


def _add_blocking_keys(embeddings: DataFrame, label: Column) -> DataFrame:
    """Select each row's id, `vector`, blocking key (`block`) and deduplication `key`."""
    vector = F.col("embedding")
    vec_id = F.col("vec_id").cast("long")
    block = F.concat(F.size(vector).cast("string"), F.lit(" "), label.cast("string"))
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        vec_id.isNotNull()
        & block.isNotNull()
        & is_finite
        & F.exists(vector, lambda v: v != 0)
    )
    key = F.concat_ws(
        " ", F.hex(F.xxhash64(block, vector)), F.hex(F.xxhash64(vector, block))
    )
    columns = {
        "vec_id": vec_id,
        "key": F.when(is_valid, key),
        "block": block,
        "vector": vector,
    }
    return embeddings.select(*(column.alias(name) for name, column in columns.items()))


def _to_scaled_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to float64 rows, scaled by powers of two so that squares cannot overflow."""
    matrix = flatten(vectors)[0].astype(np.float64).reshape(-1, dim)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, dim)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_principal_axes(distinct_vectors: DataFrame, dim: int) -> np.ndarray:
    """Compute the principal axes of the normalised vectors of dimension `dim`.

    The axes are returned as matrix columns in descending order of eigenvalue.
    """

    def sum_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _to_unit_vectors(batch["vector"], dim)
            total += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "value": total[total != 0]}
        )

    vectors = distinct_vectors.filter(F.size("vector") == dim).select("vector")
    partial_sums = vectors.mapInArrow(sum_second_moments, "cell long, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    matrix = np.zeros((dim, dim))
    matrix.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return np.ascontiguousarray(np.linalg.eigh(matrix).eigenvectors[:, ::-1])


def _build_tiles(
    distinct_vectors: DataFrame, axes: np.ndarray, radius: float, tile_rows: int
) -> DataFrame:
    """Split each `block` into tiles of nearby `members`, with bounding box `low` to `high`."""

    def project(vectors: pa.Array) -> pa.Array:
        matches_dim = pc.list_value_length(vectors).to_numpy() == len(axes)
        leading = np.zeros((len(vectors), BOUNDING_BOX_DIMS))
        leading[matches_dim, : len(axes)] = (
            _to_unit_vectors(vectors.filter(matches_dim), len(axes))
            @ axes[:, :BOUNDING_BOX_DIMS]
        )
        return unflatten(leading.ravel(), np.full(len(vectors), BOUNDING_BOX_DIMS))

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            while (size := _first_tile_size(buffer, tile_rows)) < len(buffer):
                yield _build_tile_batch(buffer[:size])
                buffer = buffer[size:]
        if buffer is not None:
            yield _build_tile_batch(buffer)

    leading = F.col("leading")
    projected = distinct_vectors.withColumn(
        "leading", apply_in_batches(project, F.col("vector"), "array<double>")
    )
    grid_cells = [
        F.floor(leading[axis] / radius) for axis in range(BOUNDING_BOX_DIMS - 1)
    ]
    sort_keys = ["block", *grid_cells, leading[BOUNDING_BOX_DIMS - 1], "key"]
    members_field = f"members array<{distinct_vectors.select(*_MEMBER_COLUMNS).schema.simpleString()}>"
    schema = f"block string, tile string, low array<double>, high array<double>, {members_field}"
    return (
        projected.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(split_into_tiles, schema)
    )


def _first_tile_size(batch: pa.RecordBatch, tile_rows: int) -> int:
    return pc.sum(pc.equal(batch["block"][:tile_rows], batch["block"][0])).as_py()


def _build_tile_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    leading = flatten(batch["leading"])[0].reshape(-1, BOUNDING_BOX_DIMS)
    members = batch.select(_MEMBER_COLUMNS).to_struct_array()
    bounding_box = {"low": [leading.min(axis=0)], "high": [leading.max(axis=0)]}
    tile_keys = {"block": batch["block"][:1], "tile": batch["key"][:1]}
    return pa.record_batch(
        {**tile_keys, **bounding_box, "members": unflatten(members, [len(batch)])}
    )


def _join_nearby_tiles(tiles: DataFrame, radius: float) -> DataFrame:
    """Pair tiles whose bounding boxes are within `radius`, with members as `left` and `right`."""
    boxes = tiles.drop("members")
    salts = F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    a = boxes.withColumn("salt", F.pmod(F.hash("tile"), _NUM_SALTS)).alias("a")
    b = boxes.withColumn("salt", salts).alias("b")
    gaps = (
        F.expr(
            f"greatest(0, a.low[{axis}] - b.high[{axis}], b.low[{axis}] - a.high[{axis}])"
        )
        for axis in range(BOUNDING_BOX_DIMS)
    )
    is_candidate = F.expr("a.tile <= b.tile") & (
        sum(gap * gap for gap in gaps) <= radius**2
    )
    pairs = (
        a.join(b, ["block", "salt"])
        .filter(is_candidate)
        .selectExpr("a.tile AS a", "b.tile AS b")
    )
    for join_key, side in (("a", "left"), ("b", "right")):
        pairs = lookup_join(
            pairs, tiles.select("tile", "members").toDF(join_key, side), join_key
        )
    return pairs


def _compare_tile_pairs(
    batches: Iterator[pa.RecordBatch], axes: np.ndarray, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_id, right_id, left, right in zip(*batch.columns):
            for (left_offset, left_members, left_matrix), (
                right_offset,
                right_members,
                right_matrix,
            ) in product(_iter_strips(left), _iter_strips(right)):
                if left_id == right_id and left_offset > right_offset:
                    continue
                rotation = axes if len(axes) == left_matrix.shape[1] else axes[:0]
                i, j = find_similar_pairs(
                    left_matrix, right_matrix, rotation, threshold
                )
                if left_id == right_id and left_offset == right_offset:
                    yield from summarise_links(
                        left_members, i[i < j], j[i < j]
                    ).to_batches()
                elif len(i):
                    all_members = pa.concat_tables([left_members, right_members])
                    yield from summarise_links(
                        all_members, i, j + len(left_members)
                    ).to_batches()


def _iter_strips(tile: pa.ListScalar) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
    """Yield a tile as (offset, members, vectors) strips whose products fit in the CPU cache."""
    members = pa.Table.from_struct_array(tile.values)
    matrix = _to_scaled_matrix(members["vector"], len(members["vector"][0]))
    for start in range(0, len(matrix), _STRIP_ROWS):
        strip = slice(start, start + _STRIP_ROWS)
        yield start, members[strip], matrix[strip]
