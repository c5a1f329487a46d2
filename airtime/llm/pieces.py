"""SentencePiece BPE encoding and decoding using vectorised merge rounds.

SentencePiece merges the best-ranked adjacent pair, leftmost first, until none is left. Merges never
cross word boundaries, so all distinct words in a batch can share one flat symbol array, with each
round applying one merge per word. The resulting ids are identical to the library's.
"""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.batches import apply_in_batches, unflatten, offsets, concat_ranges
from airtime.llm.characters import to_code_points
from airtime.llm.columns import sanitize_utf8

# Represents a space inside a piece.
SPACE_MARKER = "▁"

# A word takes one round per merge, so an unsplittable run of more symbols than this, such as a
# page of one repeated letter, is merged using a heap instead. The result is the same.
LONGEST_IN_ROUNDS = 512

NO_MERGE = (1 << 31) - 1
_SLICE_SIZE = 2 << 20


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a BPE model with byte fallback.

    A symbol is a piece id, or `size` plus the code point for an out-of-vocabulary character.
    `pairs` lists the mergeable symbol pairs, aligned with their `ranks` and `merged` ids.
    """

    size: int
    bos_id: int
    eos_id: int
    adds_space: bool
    characters: np.ndarray
    character_ids: np.ndarray
    neighbours: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array

    def encode(
        self, texts: pa.Array, bos: bool = False, eos: bool = False
    ) -> pa.ListArray:
        """Encode each text as token ids. Each distinct word is encoded only once."""
        words, word_counts = self._words(texts)
        distinct_words = words.dictionary_encode()
        ids, lengths = self._encode_words(distinct_words.dictionary.to_pylist())
        word_indices = distinct_words.indices.to_numpy()
        bounds = offsets(lengths[word_indices])[offsets(word_counts)]
        flat = (
            unflatten(ids.astype(np.int32), lengths)
            .take(word_indices)
            .flatten()
            .to_numpy()
        )
        if eos:
            flat = np.insert(flat, bounds[1:], self.eos_id)
            bounds = bounds + np.arange(len(bounds))
        if bos:
            flat = np.insert(flat, bounds[:-1], self.bos_id)
        return unflatten(flat, np.diff(bounds) + bos)

    def decode(self, lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text, or to null if it contains a null or out-of-range id."""
        ids = pc.list_flatten(lists).fill_null(-1).to_numpy()
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        bounds = offsets(lengths)
        is_invalid = (ids < 0) | (ids >= self.size)
        surface_ids = np.where(is_invalid, 0, ids)

        # Strip the dummy prefix space added during encoding from each text's first non-empty piece.
        non_empty = np.flatnonzero(
            pc.binary_length(self.surfaces).to_numpy()[surface_ids]
        )
        first = np.append(non_empty, len(ids))[np.searchsorted(non_empty, bounds[:-1])]
        malformed_positions = self._stray_bytes(surface_ids, bounds)
        surface_ids[first[first < bounds[1:]]] += self.size
        surface_ids[malformed_positions] = 2 * self.size

        null_mask = pa.array(np.diff(offsets(is_invalid)[bounds]) > 0)
        parts = pa.ListArray.from_arrays(
            bounds, self.surfaces.take(surface_ids), mask=null_mask
        )
        return pc.binary_join(parts, b"").cast(pa.string())

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words, including their leading spaces, and the word count of each text."""
        prefix = " " * self.adds_space
        prefixed = [
            (t and prefix + t.replace(SPACE_MARKER, " ")).encode()
            for t in texts.to_pylist()
        ]
        data = b"".join(prefixed)
        bounds = offsets([len(text) for text in prefixed])
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_start[bounds] = True
        splits = np.flatnonzero(is_start)
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, *map(pa.py_buffer, (splits, data))
        )
        return words, np.diff(np.searchsorted(splits, bounds))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `words` and the token count of each word."""
        codes = to_code_points("".join(words).replace(" ", SPACE_MARKER)).astype(
            np.int64
        )
        bounds = offsets([len(word) for word in words])
        char_indices = self._index["characters"].get_indexer(codes)
        symbols = np.where(
            char_indices >= 0, self.character_ids[char_indices], self.size + codes
        )

        # Split words further between characters that are never adjacent in any piece.
        is_start = np.ones(len(codes) + 1, bool)
        is_start[1:-1] = (
            self._index["neighbours"].get_indexer(pack_pair(codes[:-1], codes[1:])) < 0
        )
        is_start[bounds] = True
        splits = np.flatnonzero(is_start)
        starts, lengths = splits[:-1], np.diff(splits)

        is_long = lengths > LONGEST_IN_ROUNDS
        self._merge_in_rounds(symbols, starts[~is_long], lengths[~is_long])
        for start, end in zip(starts[is_long], splits[1:][is_long]):
            symbols[start:end] = self._merge_from_heap(symbols[start:end].tolist())
        remaining = np.flatnonzero(symbols >= 0)
        ids, counts = self._spell_unknown(symbols[remaining])
        return ids, np.diff(offsets(counts)[np.searchsorted(remaining, bounds)])

    def _merge_in_rounds(
        self, result: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply BPE merges in place to the given words of `result`, setting vacated slots to -1."""
        positions = concat_ranges(starts, lengths)
        symbols = result[positions]
        pair_ids = self._pair(symbols, np.roll(symbols, -1))
        while len(symbols):
            bounds = offsets(lengths)
            pair_ids[bounds[1:] - 1] = -1
            # With the position in the low bits, the minimum is a word's leftmost best-ranked pair.
            best = np.minimum.reduceat(
                pack_pair(self.ranks[pair_ids], np.arange(len(pair_ids))), bounds[:-1]
            )
            has_merge = best >> 32 != NO_MERGE
            merge_idx = best[has_merge] & 0xFFFFFFFF
            symbols[merge_idx] = result[positions[merge_idx]] = self.merged[
                pair_ids[merge_idx]
            ]
            result[positions[merge_idx + 1]] = -1
            pair_ids[merge_idx - 1] = self._pair(
                symbols[merge_idx - 1], symbols[merge_idx]
            )
            pair_ids[merge_idx] = self._pair(
                symbols[merge_idx], symbols.take(merge_idx + 2, mode="wrap")
            )

            is_active = np.repeat(has_merge, lengths)
            is_active[merge_idx + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            positions = positions[active]
            pair_ids = pair_ids[active]
            lengths = lengths[has_merge] - 1

    def _merge_from_heap(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to a single long word one at a time, using a priority queue."""
        end = len(symbols)
        symbols = [*symbols, -1]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(pos: int) -> None:
            key = pack_pair(symbols[pos], symbols[next_pos[pos]])
            if key in self._merges:
                heapq.heappush(heap, (self._merges[key][0], pos, key))

        for pos in range(end):
            push_candidate(pos)
        while heap:
            _, pos, key = heapq.heappop(heap)
            right = next_pos[pos]
            if pack_pair(symbols[pos], symbols[right]) == key:
                symbols[pos], symbols[right] = self._merges[key][1], -1
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols[:end]

    def _spell_unknown(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to unknown characters. Return the ids and the id count per symbol."""
        is_unknown = symbols >= self.size
        utf8_chars = [
            chr(code).encode() for code in (symbols[is_unknown] - self.size).tolist()
        ]
        counts = np.ones(len(symbols), np.int64)
        counts[is_unknown] = [len(character) for character in utf8_chars]
        ids = np.repeat(symbols, counts)
        ids[ids >= self.size] = self.byte_ids[
            np.frombuffer(b"".join(utf8_chars), np.uint8)
        ]
        return ids, counts

    def _stray_bytes(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the positions of byte pieces that are not part of a valid UTF-8 sequence."""
        id_to_byte = np.zeros(self.size, np.uint8)
        id_to_byte[self.byte_ids] = np.arange(256)
        values = id_to_byte[ids]
        positions = np.flatnonzero(values > 127)
        is_run_start = (np.diff(positions, prepend=-2) > 1) | np.isin(positions, bounds)
        delimited = np.insert(values[positions], np.flatnonzero(is_run_start), 0)
        sanitised = (
            delimited.tobytes()
            .decode(errors="surrogateescape")
            .encode(errors="replace")
        )
        return positions[
            (np.frombuffer(sanitised, np.uint8) != delimited)[delimited > 0]
        ]

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in `pairs`, or -1 if absent (`ranks[-1]` is `NO_MERGE`)."""
        return self._index["pairs"].get_indexer(pack_pair(left, right))

    @cached_property
    def _index(self) -> dict[str, pd.Index]:
        return {
            n: pd.Index(getattr(self, n)) for n in ("characters", "neighbours", "pairs")
        }

    @cached_property
    def _merges(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist()))
        )


def encode_texts(
    documents: DataFrame, model: PieceModel, *, bos: bool = False, eos: bool = True
) -> DataFrame:
    """Add or replace an `ids` column with the token ids of each row's full `text`.

    A null text is encoded as an empty string, which yields only the requested BOS and EOS ids.
    """
    ids = apply_in_batches(
        lambda texts: model.encode(texts, bos, eos),
        sanitize_utf8("text"),
        "array<int>",
        _SLICE_SIZE,
    )
    return documents.withColumn("ids", ids)


def decode_ids(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace a `decoded` column with the text of each row's `ids`.

    BOS and EOS ids produce no text, and byte pieces that are invalid UTF-8 decode to U+FFFD.
    A null list gives an empty string; a list containing a null or out-of-range id gives null.
    """
    decoded = apply_in_batches(model.decode, F.col("ids"), "string", _SLICE_SIZE)
    return encoded.withColumn("decoded", decoded)


def pack_pair(high: int | np.ndarray, low: int | np.ndarray) -> int | np.ndarray:
    """Pack two 31-bit integers into one 64-bit integer."""
    return high << 32 | low
