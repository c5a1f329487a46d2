"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. `shingles` counts every shingle in the corpus. A document with too many unique shingles cannot
   match any other, which prunes most documents.
2. The remaining sets get token-combination `signatures` and are deduplicated.
3. Each set is verified against its hub, the most typical set it shares a signature with. Sets that
   match a hub form its star, and those that do not form a second block for the same hub.
4. Blocks are split into bounded tiles. A set is replicated to another block only if they share a
   signature, and each tile pair verifies its candidates using exact intersection sizes.

A star is connected through its hub, so finding components needs no comparisons within it. The cost
of a cluster of near duplicates is therefore linear in its size, even if it is much of the corpus.
"""

from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from airtime.llm.batches import flatten, limit_arrow_batch_size, offsets, parent_indices
from airtime.llm.columns import unique_column_name
from airtime.llm.links import LINK_SUMMARY_SCHEMA, summarise_links, with_components
from airtime.llm.shingles import ShingleSets, map_shingle_sets
from airtime.llm.signatures import min_overlap, signatures
from airtime.operators.joins import MOST_BROADCAST_KEYS, broadcast_if_small, lookup_join
from airtime.operators.ranking import deduplicate
from airtime.session import checkpoint, checkpoint_with_aggregate

# Target total weight per tile. A set's weight is its token count, with a floor of `_MIN_WEIGHT`.
TILE_WEIGHT = 1 << 18
_MIN_WEIGHT = 512
_COLUMNS_PER_CHUNK = 4096

_SETS_SCHEMA = "doc_id long, n_shingles long, key string, tokens array<long>, signatures array<long>"
_INT64_LIST_TYPE = pa.list_(pa.int64())
_SET_DESCRIPTOR_TYPE = pa.struct(
    {"key": pa.string(), "tokens": _INT64_LIST_TYPE, "signatures": _INT64_LIST_TYPE}
)
_Sizes = Column | np.ndarray


class JaccardJoin:
    """Similarity self-join over rows with an integer `doc_id` and a `text`.

    Each text is represented by its distinct shingles of `width` words, as defined by `ShingleSets`.
    Two rows are linked if their intersection is at least `threshold` of their union, tested with
    integer arithmetic. There are no false negatives.

    A row has no links if its id is null, or its text is null or has no words. Rows with a duplicate
    id are each counted and returned, and share a component. Other columns are ignored.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        *,
        chunk_bytes: int = 6 << 20,
        tile_weight: int = TILE_WEIGHT,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "the width must be positive and the threshold above 0 and at most 1"
            )
        limit_arrow_batch_size(documents.sparkSession)
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        signature_fn = partial(_compute_chunk_signatures, threshold=self._threshold)
        sets = map_shingle_sets(
            documents, width, signature_fn, _SETS_SCHEMA, chunk_bytes
        )
        self._sets = checkpoint(sets, release_shuffles=True)
        self._groups = checkpoint(_deduplicate_sets(self._sets), release_shuffles=True)
        self._blocks = checkpoint(
            _blocks(self._groups, self._threshold), release_shuffles=True
        )
        self._tile_weight = tile_weight

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

        `component_id` is the smallest id in the connected component; `kept` marks rows with that id.
        """
        hub_edges = self._blocks.where("in_star").selectExpr(
            "key", "first_id", "0L", "hub_id"
        )
        return self._classes(self._findings(within_stars=False).union(hub_edges)).drop(
            "n_links"
        )

    def classes(self) -> DataFrame:
        """Return `components` plus `n_links`, the number of other rows linked to each row.

        This verifies every candidate pair, but pairs are aggregated within each task.
        """
        return self._classes(self._findings(within_stars=True))

    def pairs(self) -> DataFrame:
        """Return the linked representatives (`left_id` <= `right_id`) with their `jaccard`."""
        threshold = self._threshold

        def list_links(sets: pa.Table) -> pa.Table:
            left_rows, right_rows, jaccard = _verify(sets, threshold)
            ids = np.sort(
                sets["first_id"].to_numpy()[np.stack([left_rows, right_rows])], axis=0
            )
            return pa.table({"left_id": ids[0], "right_id": ids[1], "jaccard": jaccard})

        schema = "left_id long, right_id long, jaccard double"
        return self._meetings(within_stars=True).applyInArrow(list_links, schema)

    def members(self) -> DataFrame:
        """Return the `representative_id` of each `doc_id` that may have links.

        Documents with the same representative are all linked to one another, and are equally similar
        to any other document. They are duplicates, or differ only in shingles unique to each.
        """
        rep_ids = self._groups.select(
            "key", F.col("first_id").alias("representative_id")
        )
        return lookup_join(
            self._sets.select("doc_id", "key"), rep_ids, "key", "inner"
        ).drop("key")

    def _classes(self, link_summary: DataFrame) -> DataFrame:
        rows = self._sets.select("doc_id", "n_shingles", "key")
        return with_components(rows, "doc_id", self._groups, link_summary)

    def _findings(self, within_stars: bool) -> DataFrame:
        threshold = self._threshold

        def count_links(sets: pa.Table) -> pa.Table:
            return summarise_links(sets, *_verify(sets, threshold)[:2])

        return self._meetings(within_stars).applyInArrow(
            count_links, LINK_SUMMARY_SCHEMA
        )

    def _meetings(self, within_stars: bool) -> GroupedData:
        """Group sets by the tile pairs where they may have a match, flagged `left` or `right`."""
        sets = self._groups.join(self._blocks.select("key", "block", "in_star"), "key")
        postings = sets.withColumn("signature", F.explode("signatures"))
        index = postings.groupBy("signature", F.col("block").alias("other")).count()
        has_local_candidate = (F.col("count") > 1) & (
            F.lit(within_stars) | ~F.col("in_star")
        )
        has_candidate = (F.col("other") != F.col("block")) | has_local_candidate
        candidates = lookup_join(
            postings, index, "signature", "inner", where=has_candidate
        )

        n_tiles = F.ceil(F.sum("weight") / self._tile_weight).alias("tiles")
        tile_counts = self._blocks.groupBy("block").agg(n_tiles)
        routes = lookup_join(
            candidates.select("key", "block", "other").distinct(), tile_counts, "block"
        )
        routes = lookup_join(routes, tile_counts.toDF("other", "other_tiles"), "other")
        tile_index = F.explode(F.sequence(F.lit(0), F.col("other_tiles") - 1))
        replicas = lookup_join(routes, self._groups, "key", "inner").withColumn(
            "number", tile_index
        )
        own_tile = F.concat_ws(" ", "block", F.pmod(F.xxhash64("key"), F.col("tiles")))
        other_tile = F.concat_ws(" ", "other", "number")
        pair_key = F.concat_ws(
            " ", F.least(own_tile, other_tile), F.greatest(own_tile, other_tile)
        )
        pair_cols = {
            "meeting": pair_key,
            "left": own_tile <= other_tile,
            "right": own_tile >= other_tile,
        }
        return (
            replicas.withColumns(pair_cols)
            .select(*self._groups.columns, *pair_cols)
            .groupBy("meeting")
        )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    broadcast_limit: int = MOST_BROADCAST_KEYS,
) -> DataFrame:
    """Keep the row with the smallest id in each `JaccardJoin` component.

    Rows with that id are deduplicated by text. Rows with a null id are all kept. All columns are
    preserved.

    If at most `broadcast_limit` ids are dropped or duplicated, only rows with duplicate ids are
    shuffled. These are deduplicated map-side first, so no task receives every copy of a row.
    """
    components = (
        JaccardJoin(documents, width, threshold).components().dropna(subset=["doc_id"])
    )
    keep_col = unique_column_name(documents, "stays")
    rank_col = unique_column_name(documents, "place")
    flagged_ids = (
        components.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    flagged_ids, (n_flagged, n_duplicated) = checkpoint_with_aggregate(
        flagged_ids.select("doc_id", F.col("kept").alias(keep_col)),
        F.array(F.count("*"), F.count_if(keep_col)),
    )
    joined = lookup_join(
        documents, broadcast_if_small(flagged_ids, n_flagged, broadcast_limit), "doc_id"
    )
    result = joined.where(F.col(keep_col).isNull())
    if n_duplicated:
        row_number = F.row_number().over(
            Window.partitionBy("doc_id", "text").orderBy("doc_id")
        )
        deduped = (
            joined.where(F.col(keep_col))
            .withColumn(rank_col, row_number)
            .where(F.col(rank_col) == 1)
        )
        result = result.union(deduped.drop(rank_col))
    return result.drop(keep_col)


def _compute_chunk_signatures(
    ids: pa.ChunkedArray, sets: ShingleSets, levels: np.ndarray, threshold: Fraction
) -> pa.Table:
    """Build a chunk's `_SETS_SCHEMA` rows. Documents that cannot match get only an id and size."""
    bounds = offsets(sets.sizes)
    n_shared = np.diff(offsets(levels[sets.members] > 0)[bounds])
    is_candidate = (n_shared > 0) & (n_shared >= min_overlap(sets.sizes, threshold))
    descriptors: list[tuple | None] = [None] * len(ids)
    for row in np.flatnonzero(is_candidate & ids.is_valid().to_numpy()):
        members = sets.members[bounds[row] : bounds[row + 1]]
        descriptors[row] = _build_set_descriptor(
            sets.tokens[members], levels[members], threshold
        )
    columns = [ids, sets.sizes, *pa.array(descriptors, _SET_DESCRIPTOR_TYPE).flatten()]
    return pa.table(columns, ["doc_id", "n_shingles", *_SET_DESCRIPTOR_TYPE.names])


def _build_set_descriptor(
    tokens: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> tuple:
    """Build one set's `_SET_DESCRIPTOR_TYPE` value. For unique tokens, only the count matters."""
    size = len(tokens)
    order = np.argsort(levels, kind="stable")[size - np.count_nonzero(levels) :]
    shared = tokens[order]
    variants_match = len(shared) >= threshold * (2 * size - len(shared))
    hash_input = (shared if variants_match else tokens).tobytes() + size.to_bytes(8)
    # Keys sort by how common a set's tokens are, so an original ranks above its edited variants.
    key = f"{round(levels.mean() * 1000):05d}{blake2b(hash_input, digest_size=12).hexdigest()}"
    set_signatures = signatures(shared, levels[order], size, threshold)
    return key, shared.view(np.int64), set_signatures.view(np.int64)


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Return one set per duplicate group, with its `first_id` and number of `copies`."""
    candidates = sets.where(F.col("key").isNotNull()).withColumnRenamed(
        "doc_id", "first_id"
    )
    copy_counts = candidates.groupBy("key").agg(F.count("*").alias("copies"))
    return deduplicate(candidates, ["key"], ["first_id"]).join(copy_counts, "key")


def _blocks(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set a `block`, `weight` and `hub_id`. `in_star` is true if it matches the hub."""
    postings = groups.select("key", F.explode("signatures").alias("signature"))
    max_keys = postings.groupBy("signature").agg(F.max("key").alias("hub"))
    hubs = (
        lookup_join(postings, max_keys, "signature")
        .groupBy("key")
        .agg(F.max("hub").alias("hub"))
    )
    sets = groups.select("key", "first_id", "n_shingles", "tokens")
    hub_pairs = lookup_join(
        sets.join(hubs, "key"), sets, {"hub": "key"}, "inner", suffix="_hub"
    )

    overlap = F.size(F.array_intersect("tokens", "tokens_hub")).cast("long")
    union = F.col("n_shingles") + F.col("n_shingles_hub") - overlap
    in_star = (F.col("key") == F.col("hub")) | _meets_threshold(
        overlap, union, threshold
    )
    return hub_pairs.withColumn("in_star", in_star).select(
        "key",
        "first_id",
        F.col("first_id_hub").alias("hub_id"),
        "in_star",
        F.concat("hub", F.when(F.col("in_star"), "+").otherwise("-")).alias("block"),
        F.greatest(F.size("tokens"), F.lit(_MIN_WEIGHT)).alias("weight"),
    )


def _verify(
    sets: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and similarity of linked pairs across two tiles or within one."""
    left, right = (np.flatnonzero(sets[side].to_numpy()) for side in ("left", "right"))
    candidates = _intersection_sizes(sets["signatures"], left, right) > 0
    i, j = np.nonzero(
        np.triu(candidates, 1) if np.array_equal(left, right) else candidates
    )
    overlap = _intersection_sizes(sets["tokens"], left, right)[i, j]
    sizes = sets["n_shingles"].to_numpy()
    union = sizes[left[i]] + sizes[right[j]] - overlap
    is_match = _meets_threshold(overlap, union, threshold)
    return left[i[is_match]], right[j[is_match]], overlap[is_match] / union[is_match]


def _meets_threshold(overlap: _Sizes, union: _Sizes, threshold: Fraction) -> _Sizes:
    return overlap * threshold.denominator >= union * threshold.numerator


def _intersection_sizes(
    sets: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes of rows `left` with rows `right` as a binary matrix product."""
    elements, lengths = flatten(sets)
    column, _ = pd.factorize(elements)
    is_shared = np.bincount(column) > 1
    row = parent_indices(lengths)[is_shared[column]]
    column = offsets(is_shared)[column[is_shared[column]]]
    total = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, is_shared.sum(), _COLUMNS_PER_CHUNK):
        in_chunk = (column >= start) & (column < start + _COLUMNS_PER_CHUNK)
        incidence = np.zeros(
            (len(lengths), column[in_chunk].max() - start + 1), np.float32
        )
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        total += (incidence[left] @ incidence[right].T).astype(np.int64)
    return total
