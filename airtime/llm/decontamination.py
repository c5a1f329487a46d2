"""Detect benchmark passages in training documents by winnowing, using built-in Spark functions.

Each run of `window` words contains several k-grams, and the one with the minimum hash is that
window's fingerprint (Schleimer, Wilkerson and Aiken, SIGMOD 2003). Adjacent windows usually select
the same k-gram, so a text has far fewer fingerprints than words, yet two texts that share a window
are guaranteed to share its fingerprint. Fingerprints are joined on their hash, and each candidate
match is extended word by word in both directions to rule out hash collisions and short matches.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.columns import (
    bind_once,
    unique_column_name,
    sanitize_utf8,
    expand_struct,
)
from airtime.operators.joins import lookup_join
from airtime.session import checkpoint_with_aggregate

# A word is a run of ASCII letters, digits and non-ASCII characters; all others are separators.
SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

# Java regexes match a class of single characters with one table lookup, but test ranges one by one.
_WORD_PATTERN = "[^{}]+".format(
    "".join(rf"\x{ord(separator):02X}" for separator in SEPARATORS)
)

_POSITION_MASK = (1 << 31) - 1


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    percent: int = 5,
    broadcast_limit: int = 2_000_000,
) -> DataFrame:
    """Annotate documents (`doc_id`, `text`) with their overlap with a benchmark (`item_id`, `text`).

    A window is `window` consecutive words of an item, or the whole item if it is shorter. Matching
    ignores ASCII case. A document word is a hit if it lies in any occurrence of a window. These
    columns are added or replaced: `n_words`; `spans`, the 0-based `start` and `end` of each run of
    hit words; `n_hit`; `item_ids`, the sorted ids of the matching items; and `contaminated`, which
    is true if there are any hits and they make up at least `percent` percent of the words.

    A null text has no words. Duplicate rows each get their own result. Duplicate item ids are
    listed once, and an item with a null id produces hits but is not listed.

    If the benchmark has at most `broadcast_limit` fingerprints, they are broadcast to filter the
    document fingerprints before the shuffle. Otherwise all fingerprints are shuffled, with the same
    result.
    """
    items, guarantees = checkpoint_with_aggregate(
        _prepare_benchmark_items(benchmark, window),
        F.sort_array(F.collect_set("guarantee")),
    )
    guarantees = guarantees or [window]
    item_fingerprints, num_fingerprints = checkpoint_with_aggregate(
        _item_fingerprints(items, guarantees, window), F.count("*")
    )

    tokenized = documents.select(
        _document_key().alias("document"), _words().alias("words")
    )
    fingerprints = F.concat(
        *(_winnow_fingerprints(F.col("words"), guarantee) for guarantee in guarantees)
    )
    # Exploding from a separate column lets the rows share `words` in generated code instead of each
    # copying it. `inline_outer` stops Spark from winnowing again just to check for an empty array.
    candidates = tokenized.withColumn("picks", fingerprints).select(
        "document", "words", F.inline_outer("picks")
    )
    if num_fingerprints <= broadcast_limit:
        candidates = candidates.join(
            F.broadcast(item_fingerprints.select("hash")), "hash", "left_semi"
        )
    candidates = candidates.select("document", "hash", "at", *_context_words(window))
    return _summarise_matches(
        documents,
        _extend_matches(lookup_join(candidates, item_fingerprints, "hash", "inner")),
        percent,
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that `mark_contamination` flags, preserving the input columns."""
    packed = documents.select("doc_id", "text", F.struct("*").alias("row"))
    marked = mark_contamination(packed, benchmark, **options)
    return marked.filter(~F.col("contaminated")).select("row.*")


def _document_key() -> Column:
    """Build a join key from the id and text hash.

    It distinguishes rows that can have different results and spreads duplicate texts across tasks.
    """
    return F.concat_ws(" ", "doc_id", F.xxhash64("text"))


def _words() -> Column:
    from_chars = ascii_uppercase + SEPARATORS
    to_chars = ascii_lowercase + " " * len(SEPARATORS)
    return F.array_remove(
        F.split(F.translate(sanitize_utf8("text"), from_chars, to_chars), " "), ""
    )


def _prepare_benchmark_items(benchmark: DataFrame, window: int) -> DataFrame:
    """Compute each item's `words`, minimum match length (`needs`) and winnowing `guarantee`.

    The guarantee threshold of a short item is rounded down to a power of two, because documents are
    winnowed once per distinct threshold.
    """
    min_match_length = F.least(F.size("words"), F.lit(window))
    thresholds = [*(1 << power for power in range(window.bit_length())), window]
    guarantee = F.array_max(
        F.filter(F.lit(thresholds), lambda threshold: threshold <= min_match_length)
    )
    tokenized = benchmark.select("item_id", _words().alias("words"))
    return tokenized.withColumns({"needs": min_match_length, "guarantee": guarantee})


def _item_fingerprints(
    items: DataFrame, guarantees: list[int], window: int
) -> DataFrame:
    cases = (
        F.when(F.col("guarantee") == size, _winnow_fingerprints(F.col("words"), size))
        for size in guarantees
    )
    exploded = items.withColumn("picks", F.coalesce(*cases)).select(
        "*", F.inline_outer("picks")
    )
    fingerprints = exploded.select(
        "hash", "item_id", "needs", *_context_words(window, "item_")
    )
    return fingerprints.filter(F.col("hash").isNotNull()).distinct()


def _winnow_fingerprints(words: Column, guarantee: int) -> Column:
    """Select the leftmost minimum-hash k-gram in each window of `guarantee` words.

    Returns an array of structs with the k-gram's `hash` and 1-based position `at`.
    """
    k = min(guarantee, max(3, guarantee // 2))

    def select_fingerprints(hashes: Column) -> Column:
        def unpack(minimum: Column) -> Column:
            position = minimum.bitwiseAND(_POSITION_MASK).cast("int")
            return F.struct(hashes[position].alias("hash"), (position + 1).alias("at"))

        # Pack the position into the low bits so that the minimum hash also gives its index.
        packed = F.transform(
            hashes, lambda code, i: code.bitwiseAND(~_POSITION_MASK).bitwiseOR(i)
        )
        minima = F.array_distinct(_sliding_reduce(packed, guarantee - k + 1, F.least))
        return F.transform(minima, unpack)

    kgram_hashes = _sliding_reduce(
        F.transform(words, lambda word: F.xxhash64(word)), k, F.xxhash64
    )
    empty = F.array().cast("array<struct<hash: long, at: int>>")
    return F.when(
        F.size(words) >= guarantee, bind_once(kgram_hashes, select_fingerprints)
    ).otherwise(empty)


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of `width` values by combining two possibly overlapping halves."""
    if width == 1:
        return values

    def combine_halves(halves: Column) -> Column:
        count = F.size(halves) - width // 2
        first = F.slice(halves, 1, count)
        second = F.slice(halves, 1 + width // 2, count)
        return F.zip_with(first, second, lambda a, b: combine(a, b))

    return bind_once(
        _sliding_reduce(values, width - width // 2, combine), combine_halves
    )


def _context_words(window: int, prefix: str = "") -> list[Column]:
    """Return the words within a window on each side of a fingerprint, ordered nearest first."""
    lookback = F.least(F.col("at") - 1, F.lit(window - 1))
    behind = F.reverse(F.slice("words", F.col("at") - lookback, lookback))
    ahead = F.slice("words", F.col("at"), window)
    return [behind.alias(f"{prefix}behind"), ahead.alias(f"{prefix}ahead")]


def _extend_matches(candidates: DataFrame) -> DataFrame:
    """Extend each candidate to the `start` and `end` of its matching words; drop short matches."""

    def common_prefix_length(side: str) -> Column:
        is_equal = F.zip_with(
            side, f"item_{side}", lambda a, b: F.coalesce(a == b, F.lit(False))
        )
        return (F.array_position(F.array_append(is_equal, False), False) - 1).cast(
            "int"
        )

    start = F.col("at") - 1 - common_prefix_length("behind")
    end = F.col("at") - 1 + common_prefix_length("ahead")
    matches = candidates.withColumns({"start": start, "end": end})
    return matches.filter(F.col("end") - F.col("start") >= F.col("needs"))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into a sorted array of disjoint spans.

    With starts and ends sorted separately, a gap occurs wherever a start exceeds the previous end.
    """

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return bind_once(starts, lambda a: bind_once(ends, lambda b: merge(a, b)))


def _summarise_matches(
    documents: DataFrame, matches: DataFrame, percent: int
) -> DataFrame:
    join_key = unique_column_name(documents, "document")
    summary_col = unique_column_name(documents, "shared")
    summary = F.struct(
        _merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    summaries = matches.groupBy(F.col("document").alias(join_key)).agg(
        summary.alias(summary_col)
    )
    n_words = F.regexp_count(sanitize_utf8("text"), F.lit(_WORD_PATTERN)).cast("long")
    keyed = documents.withColumns({join_key: _document_key(), "n_words": n_words})

    spans, item_ids = (
        F.coalesce(F.col(summary_col)[name], F.array())
        for name in ("spans", "item_ids")
    )
    n_hit = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    result = F.struct(
        spans.alias("spans"),
        n_hit.alias("n_hit"),
        item_ids.alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )
    return expand_struct(lookup_join(keyed, summaries, join_key), result).drop(
        join_key, summary_col
    )
