"""Toxicity classification using multiple-instance learning.

A document is a bag of sentences and is toxic if any sentence is. Each sentence gets a logistic
score from hashed character n-grams of its words, and the document score is their noisy-OR,
1 - prod(1 - score). Training uses only document-level labels, but the weights concentrate on the
sentences that explain those labels, which allows the offending sentences to be located.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.batches import (
    apply_in_batches,
    unflatten,
    parent_indices,
    concat_ranges,
    iter_slices,
)
from airtime.llm.characters import NEWLINE, SPACE, STOP, CharacterBatch
from airtime.llm.columns import sanitize_utf8, expand_struct
from airtime.llm.sampling import sample_labelled_documents

# A word's features are the full word, its prefixes (shared with inflected forms), and its inner
# n-grams (shared with compounds).
STEM_SIZES = range(3, 9)
NGRAM_SIZE = 5

_SLICE_BYTES = 1 << 20
_RESULT_SCHEMA = (
    "score double, offending array<struct<start: int, end: int, score: double>>"
)


class SentenceBatch:
    """A batch of texts split into sentences and words, with features for each distinct word.

    A sentence ends at a line break or at terminal punctuation. ASCII punctuation only counts when
    followed by whitespace.
    """

    def __init__(self, texts: Sequence[str]):
        characters = CharacterBatch(texts)
        kinds = characters.kinds
        stops = np.flatnonzero(kinds == STOP)
        punctuation_ends = (
            stops[(kinds[stops + 1] >= SPACE) | (characters.codes[stops] > 127)] + 1
        )
        boundaries = np.union1d(punctuation_ends, np.flatnonzero(kinds == NEWLINE))
        starts, ends = characters.words()
        boundary_idx = np.searchsorted(boundaries, ends)
        is_first_word = np.diff(boundary_idx, prepend=-1) > 0

        self.text = characters.text_at(starts[is_first_word])
        self.start = starts[is_first_word] - characters.starts[self.text]
        self.end = (
            boundaries[boundary_idx[is_first_word]] - characters.starts[self.text]
        )
        self.sentence_of_use = np.cumsum(is_first_word) - 1
        self.word_of_use, vocabulary = pd.factorize(characters.hashes(starts, ends))
        self.word_count = len(vocabulary)

        example_idx = np.empty(len(vocabulary), np.int64)
        example_idx[self.word_of_use] = np.arange(len(starts))
        self.word_of_feature, self.features = _extract_word_features(
            characters, starts[example_idx], ends[example_idx]
        )

    def feature_counts(self) -> pd.Series:
        """Count the occurrences of each feature."""
        counts = np.bincount(self.word_of_use)[self.word_of_feature]
        return pd.Series(counts).groupby(self.features, sort=False).sum()

    def occurrences(self, feature_index: pd.Index) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and `feature_index` position of each known feature occurrence."""
        feature_ids = feature_index.get_indexer(self.features)
        word_ids = self.word_of_feature[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        feature_ids = feature_ids[np.argsort(word_ids, kind="stable")]
        counts = np.bincount(word_ids, minlength=self.word_count)
        lengths = counts[self.word_of_use]
        starts = (np.cumsum(counts) - counts)[self.word_of_use]
        return parent_indices(lengths), feature_ids[concat_ranges(starts, lengths)]


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level logistic model over hashed word features.

    A sentence's logit is `bias` plus the `weights` of the `features` it contains. A sentence with
    no known features scores 0, so length alone never makes a text toxic.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def judge(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        """Return the toxicity score and offending sentences of each text."""
        sentences = SentenceBatch(texts.to_pylist())
        word_positions, feature_ids = sentences.occurrences(pd.Index(self.features))
        sentence_ids = sentences.sentence_of_use[word_positions]
        weight_sums = np.bincount(
            sentence_ids, self.weights[feature_ids], len(sentences.text)
        )
        logits = np.where(weight_sums > 0, self.bias + weight_sums, -np.inf)
        sentence_scores, doc_scores = _noisy_or(logits, sentences.text, len(texts))

        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, sentences.text, sentence_scores)
        cutoffs = np.where(
            doc_scores >= threshold, np.minimum(max_scores, threshold), np.inf
        )
        is_offending = sentence_scores >= cutoffs[sentences.text]
        span_bounds = [
            pa.array(bounds[is_offending], pa.int32())
            for bounds in (sentences.start, sentences.end)
        ]
        spans = pa.StructArray.from_arrays(
            [*span_bounds, sentence_scores[is_offending]], ["start", "end", "score"]
        )
        offending = unflatten(
            spans, np.bincount(sentences.text[is_offending], minlength=len(texts))
        )
        return pa.StructArray.from_arrays(
            [doc_scores, offending], ["score", "offending"]
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    max_bytes: int = 24 << 20,
    max_features: int = 8192,
    penalty_scale: float = 10.0,
    dropout: float = 0.2,
    steps: int = 200,
) -> ToxicityModel:
    """Fit a sentence-level model from document-level `labels` (`doc_id`, `label`).

    Training uses a sample of at most `max_rows` labelled documents and `max_bytes` of text, and the
    `max_features` features most significantly overrepresented in toxic documents. Weights are
    non-negative, so benign words cannot offset an insult. Each weight has an L1 penalty of
    (`penalty_scale` / the feature's log-likelihood ratio) ** 2, which suppresses spurious features.
    Each step masks a `dropout` fraction of the words, so that insults that usually co-occur are
    also detected on their own. With no toxic examples, the model scores every text 0.
    """
    sample_df = sample_labelled_documents(documents, labels, max_rows, max_bytes)
    rows = sample_df.select("doc_id", "label", sanitize_utf8("text").alias("text"))
    rows = rows.orderBy(F.desc("label"), "doc_id").toArrow()
    texts = rows["text"]
    is_toxic = rows["label"].to_numpy()
    llr = _select_features(
        texts[: is_toxic.sum()], texts[is_toxic.sum() :], max_features
    )
    feature_index = llr.index
    l1_penalties = (penalty_scale / llr.to_numpy()) ** 2

    occurrence_batches = []
    bag_batches = []
    sentence_offset = 0
    word_offset = 0
    for text_offset, sentences in _iter_sentence_batches(texts):
        word_positions, feature_ids = sentences.occurrences(feature_index)
        word_ids, unique_positions = pd.factorize(word_positions)
        sentence_ids = sentences.sentence_of_use[word_positions]
        occurrence_batches.append(
            np.stack(
                [sentence_ids + sentence_offset, word_ids + word_offset, feature_ids]
            )
        )
        bag_batches.append(sentences.text + text_offset)
        sentence_offset += len(sentences.text)
        word_offset += len(unique_positions)
    bag_ids = np.concatenate(bag_batches)
    if not is_toxic[bag_ids].any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0)
    params = _maximise_likelihood(
        *np.hstack(occurrence_batches), bag_ids, is_toxic, l1_penalties, dropout, steps
    )
    weights, bias = params[:-1], params[-1]
    return ToxicityModel(
        feature_index.to_numpy()[weights > 0], weights[weights > 0], bias
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the toxicity `score` of each row's full `text` and its `offending` sentences.

    `offending` lists the sentences scoring at least `threshold`, each with its `score` and its
    `start` and `end` code point offsets. If a document reaches the threshold but no single sentence
    does, its highest-scoring sentences are listed instead. Null text and text without words score
    0. Existing columns with these two names are replaced. Does not trigger a shuffle.
    """
    predictions = apply_in_batches(
        lambda texts: model.judge(texts, threshold),
        sanitize_utf8("text"),
        _RESULT_SCHEMA,
        _SLICE_BYTES,
    )
    return expand_struct(documents, predictions)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that `score_toxicity` scores below `threshold`, preserving the input columns."""
    packed_df = documents.select("text", F.struct("*").alias("row"))
    return (
        score_toxicity(packed_df, model)
        .where(F.col("score") < threshold)
        .select("row.*")
    )


def _extract_word_features(
    characters: CharacterBatch, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's word index and hash. The low bits separate the three feature types."""
    ngram_counts = np.maximum(ends - starts - NGRAM_SIZE, 0)
    ngram_starts = concat_ranges(starts + 1, ngram_counts)
    word_ids = [np.arange(len(starts)), parent_indices(ngram_counts)]
    hashes = [
        characters.hashes(starts, ends),
        characters.hashes(ngram_starts, ngram_starts + NGRAM_SIZE) ^ 1,
    ]
    for size in STEM_SIZES:
        word_ids.append(np.flatnonzero(ends - starts >= size))
        hashes.append(
            characters.hashes(starts[word_ids[-1]], starts[word_ids[-1]] + size) ^ 2
        )
    return np.concatenate(word_ids), np.concatenate(hashes)


def _iter_sentence_batches(
    texts: pa.ChunkedArray,
) -> Iterator[tuple[int, SentenceBatch]]:
    for batch_slice in iter_slices(
        pc.binary_length(texts).to_numpy(), _SLICE_BYTES // 2
    ):
        yield batch_slice.start, SentenceBatch(texts[batch_slice].to_pylist())


def _select_features(
    toxic_texts: pa.ChunkedArray, clean_texts: pa.ChunkedArray, max_features: int
) -> pd.Series:
    """Return the top log-likelihood ratios of repeated features 4x or more as common in toxic text."""
    counts = pd.concat(
        sentences.feature_counts()
        for _, sentences in _iter_sentence_batches(toxic_texts)
    )
    toxic_total, clean_total = counts.sum() + 1, 1
    counts = counts.groupby(level=0).sum()
    toxic_counts = counts[counts > 1]
    clean_counts = toxic_counts * 0
    for _, sentences in _iter_sentence_batches(clean_texts):
        counts = sentences.feature_counts()
        clean_counts += counts.reindex(toxic_counts.index, fill_value=0)
        clean_total += counts.sum()
    pooled_rate = (toxic_counts + clean_counts) / (toxic_total + clean_total)
    llr = toxic_counts * np.log(toxic_counts / toxic_total / pooled_rate)
    llr += clean_counts * np.log(clean_counts.clip(lower=1) / clean_total / pooled_rate)
    return llr[toxic_counts / toxic_total >= 4 * clean_counts / clean_total].nlargest(
        max_features
    )


def _noisy_or(
    logits: np.ndarray, bag_ids: np.ndarray, num_bags: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability that each sentence is toxic and that each bag has a toxic sentence."""
    hazards = np.logaddexp(0, logits)
    return -np.expm1(-hazards), np.abs(
        np.expm1(-np.bincount(bag_ids, hazards, num_bags))
    )


def _maximise_likelihood(
    sentence_ids: np.ndarray,
    word_ids: np.ndarray,
    feature_ids: np.ndarray,
    bag_ids: np.ndarray,
    is_toxic: np.ndarray,
    l1_penalties: np.ndarray,
    dropout: float,
    steps: int,
) -> np.ndarray:
    """Maximise the noisy-OR log-likelihood with projected Adam. Return the weights, then the bias."""
    num_features = len(l1_penalties)
    num_words = word_ids.max(initial=0) + 1
    rng = np.random.default_rng(0)
    params = np.append(np.zeros(num_features), np.log(is_toxic.sum() / len(bag_ids)))
    moment1 = moment2 = np.zeros(num_features + 1)
    for step in range(1, steps + 1):
        keep_mask = (rng.random(num_words) >= dropout)[word_ids]
        logits = params[-1] + np.bincount(
            sentence_ids, params[feature_ids] * keep_mask, len(bag_ids)
        )
        sentence_scores, doc_scores = _noisy_or(logits, bag_ids, len(is_toxic))
        logit_grads = (
            sentence_scores * (1 - is_toxic / np.maximum(doc_scores, 1e-12))[bag_ids]
        )
        weight_grads = np.bincount(
            feature_ids, logit_grads[sentence_ids] * keep_mask, num_features
        )
        gradient = np.append(weight_grads + l1_penalties, logit_grads.sum())
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        params -= (
            0.1
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-3)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params
