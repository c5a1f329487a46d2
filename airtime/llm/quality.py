"""Text quality scoring with an additive model over language-independent features."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airtime.llm import characters as chars
from airtime.llm.additive import AdditiveModel, fit_additive_model
from airtime.llm.batches import apply_in_batches, flatten, unflatten, parent_indices
from airtime.llm.columns import sanitize_utf8
from airtime.llm.sampling import sample_labelled_documents

# Order matters: the model's terms refer to these features by index.
FEATURE_NAMES = (
    "characters",
    "words",
    "word_length",
    "line_length",
    "sentence_length",
    "upper_case",
    "digits",
    "stops",
    "punctuation",
    "symbols",
    "spaces",
    "short_words",
    "capitalised_words",
    "distinct_words",
    "doubled_words",
    "commonest_word",
    "closed_lines",
    "distinct_lines",
)


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, *, max_rows: int = 40_000, **options: int
) -> AdditiveModel:
    """Fit a quality model on at most `max_rows` documents with `labels` (`doc_id`, `label`).

    Features are computed on the executors, so the texts are never collected. `options` are passed
    to `fit_additive_model`. Without labelled documents, the model scores every text 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        features = compute_text_features(texts.to_pylist())
        return unflatten(features.ravel(), np.full(len(features), len(FEATURE_NAMES)))

    features_col = apply_in_batches(
        extract_features, sanitize_utf8("text"), "array<double>"
    ).alias("statistics")
    sample = sample_labelled_documents(documents, labels, max_rows).select(
        "doc_id", "label", features_col
    )
    table = sample.toArrow().sort_by("doc_id")
    features = flatten(table["statistics"])[0].reshape(-1, len(FEATURE_NAMES))
    return fit_additive_model(features, table["label"].to_numpy(), **options)


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace a `score` column with the quality of each row's full `text`, from 0 to 1.

    A null text is scored as an empty string. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(compute_text_features(texts.to_pylist())))

    return documents.withColumn(
        "score", apply_in_batches(score_batch, sanitize_utf8("text"), "double")
    )


def compute_text_features(texts: Sequence[str]) -> np.ndarray:
    """Return one feature row per text, in `FEATURE_NAMES` order. Zero denominators count as 1."""
    batch = chars.CharacterBatch(texts)
    kinds, sizes = batch.kinds, np.diff(batch.starts)
    n_kinds = len(chars.KINDS)
    flat_counts = np.bincount(
        parent_indices(sizes) * n_kinds + kinds, minlength=len(sizes) * n_kinds
    )
    kind_counts = flat_counts.reshape(-1, n_kinds).T
    n_chars = sizes - 1
    n_letters = kind_counts[chars.LOWER] + kind_counts[chars.UPPER]

    starts, ends = batch.words()
    words = _SegmentStats(batch, starts, ends)
    line_starts, line_ends = chars.find_runs(kinds != chars.NEWLINE)
    lines = _SegmentStats(batch, line_starts, line_ends)
    features = {
        "characters": n_chars,
        "words": words.count,
        "word_length": words.mean(ends - starts),
        "line_length": lines.mean(line_ends - line_starts),
        "sentence_length": _safe_ratio(words.count, kind_counts[chars.STOP]),
        "upper_case": _safe_ratio(kind_counts[chars.UPPER], n_letters),
        "digits": _safe_ratio(kind_counts[chars.DIGIT], n_chars),
        "stops": _safe_ratio(kind_counts[chars.STOP], n_chars),
        "punctuation": _safe_ratio(kind_counts[chars.PUNCTUATION], n_chars),
        "symbols": _safe_ratio(kind_counts[chars.SYMBOL], n_chars),
        "spaces": _safe_ratio(kind_counts[chars.SPACE], n_chars),
        "short_words": words.mean(ends - starts <= 3),
        "capitalised_words": words.mean(kinds[starts] == chars.UPPER),
        "distinct_words": _safe_ratio(words.distinct, words.count),
        "doubled_words": words.mean(np.diff(words.keys, prepend=~words.keys[:1]) == 0),
        "commonest_word": _safe_ratio(words.commonest, words.count),
        "closed_lines": lines.mean(kinds[line_ends - 1] == chars.STOP),
        "distinct_lines": _safe_ratio(lines.distinct, lines.count),
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])


class _SegmentStats:
    """Per-text statistics for the words or lines in a batch."""

    def __init__(
        self, batch: chars.CharacterBatch, starts: np.ndarray, ends: np.ndarray
    ):
        self.text = batch.text_at(starts)
        self.count = np.bincount(self.text, minlength=batch.count)
        self.keys = self.text << 32 | (batch.hashes(starts, ends) >> 32).astype(
            np.int64
        )
        keys, key_counts = np.unique(self.keys, return_counts=True)
        self.distinct = np.bincount(keys >> 32, minlength=batch.count)
        self.commonest = np.zeros(batch.count, np.int64)
        np.maximum.at(self.commonest, keys >> 32, key_counts)

    def mean(self, values: np.ndarray) -> np.ndarray:
        return _safe_ratio(np.bincount(self.text, values, len(self.count)), self.count)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
