"""Word shingles for each document and their document frequencies across the corpus.

Exploding to one row per shingle and document would produce several times the size of the corpus,
and a common shingle would skew a third of all documents onto one task. Instead, documents are
hash-partitioned into chunks. Each chunk sends each distinct shingle once, as a four-byte
fingerprint and a count, to the bucket that aggregates it. The bucket responds with a one-byte
frequency level per shingle, in request order.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.batches import (
    flatten,
    unflatten,
    offsets,
    parent_indices,
    concat_ranges,
    mix64,
)
from airtime.llm.columns import sanitize_utf8

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class ShingleSets:
    """The sets of `width`-word shingles for a batch of texts, stored as 64-bit hashes (tokens).

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words
    has a single shingle of all its words. `tokens` holds the sorted distinct tokens, `members` each
    text's indices into `tokens`, concatenated in text order, and `sizes` each text's set size.
    """

    def __init__(self, texts: pa.ChunkedArray, width: int):
        word_hashes, word_counts = _hash_words(texts)
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        starts = concat_ranges(offsets(word_counts)[:-1], shingle_counts)
        widths = np.repeat(np.minimum(word_counts, width), shingle_counts)
        hashes = np.zeros(len(starts), np.uint64)
        for i in range(width):
            hashes = hashes * _HASH_MULTIPLIER + word_hashes.take(
                starts + i, mode="clip"
            ) * (i < widths)
        self.tokens, token_ids = np.unique(mix64(hashes), return_inverse=True)
        text_token_pairs = np.sort(parent_indices(shingle_counts) << 32 | token_ids)
        text_token_pairs = text_token_pairs[np.diff(text_token_pairs, prepend=-1) > 0]
        self.members = text_token_pairs & 0xFFFFFFFF
        self.sizes = np.bincount(text_token_pairs >> 32, minlength=len(word_counts))


def map_shingle_sets(
    documents: DataFrame,
    width: int,
    func: Callable[[pa.ChunkedArray, ShingleSets, np.ndarray], pa.Table],
    schema: str,
    chunk_bytes: int,
) -> DataFrame:
    """Apply `func` to the document IDs, shingle sets and token frequency levels of each chunk.

    Each chunk holds about `chunk_bytes` of text. A token at level n occurs in at most 2 ** n
    documents, so level 0 guarantees it is unique to one document. Levels are consistent across
    chunks. Tokens that collide on both bucket and four-byte fingerprint are counted together,
    which can only overestimate a level.
    """
    texts_df = documents.select(
        F.col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    total_bytes = (
        documents.select(F.sum(F.zeroifnull(F.octet_length("text")) + 16)).first()[0]
        or 0
    )
    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_chunks = max(shuffle_partitions, -(-total_bytes // chunk_bytes))

    chunk_id = F.pmod(F.xxhash64("doc_id", "text"), num_chunks)
    chunks = (
        texts_df.withColumn("chunk", chunk_id).repartition("chunk").groupBy("chunk")
    )
    requests_df = chunks.applyInArrow(
        lambda rows: _build_frequency_requests(rows, width, num_chunks),
        "chunk long, bucket long, marks array<int>, counts array<int>",
    )
    responses_df = requests_df.groupBy("bucket").applyInArrow(
        _compute_frequency_levels, "asker long, bucket long, levels array<tinyint>"
    )

    def process_chunk(rows: pa.Table, responses: pa.Table) -> pa.Table:
        levels, _ = flatten(responses.sort_by("bucket")["levels"])
        return func(rows["doc_id"], ShingleSets(rows["text"], width), levels)

    return chunks.cogroup(responses_df.groupBy("asker")).applyInArrow(
        process_chunk, schema
    )


def _hash_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
    words = word_lists.flatten().dictionary_encode()
    hashes = pd.util.hash_array(
        words.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    word_ids = words.indices.to_numpy()
    non_empty = (pc.binary_length(words.dictionary).to_numpy() > 0)[word_ids]
    return hashes[word_ids[non_empty]], np.diff(
        offsets(non_empty)[word_lists.offsets.to_numpy()]
    )


def _build_frequency_requests(rows: pa.Table, width: int, num_buckets: int) -> pa.Table:
    """Range-partition a chunk's tokens into buckets, which preserves their sort order."""
    shingle_sets = ShingleSets(rows["text"], width)
    bucket_ids, lengths = np.unique(
        (shingle_sets.tokens >> 32) * num_buckets >> 32, return_counts=True
    )
    return pa.table(
        {
            "chunk": pa.repeat(rows["chunk"][0], len(bucket_ids)),
            "bucket": bucket_ids.astype(np.int64),
            "marks": unflatten(shingle_sets.tokens.astype(np.int32), lengths),
            "counts": unflatten(
                np.bincount(shingle_sets.members).astype(np.int32), lengths
            ),
        }
    )


def _compute_frequency_levels(asked: pa.Table) -> pa.Table:
    fingerprints, lengths = flatten(asked["marks"])
    fingerprint_ids, _ = pd.factorize(fingerprints)
    levels = np.frexp(np.bincount(fingerprint_ids, flatten(asked["counts"])[0]) - 1)[
        1
    ].astype(np.int8)
    key_columns = {"asker": asked["chunk"], "bucket": asked["bucket"]}
    return pa.table(
        {**key_columns, "levels": unflatten(levels[fingerprint_ids], lengths)}
    )
