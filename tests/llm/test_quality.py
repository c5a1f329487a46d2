"""Test the additive quality model and its text features. The low-quality texts are synthetic."""

import random

import numpy as np
import pytest

from airtime.llm.additive import fit_additive_model
from airtime.llm.quality import (
    FEATURE_NAMES,
    fit_quality_model,
    score_quality,
    compute_text_features,
)
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    collect_ordered,
    labels,
    generate_text,
)


def generate_labelled_texts(
    rng: random.Random, count: int
) -> tuple[list[str], list[int]]:
    corruptions = [str.upper, lambda t: t.replace(" ", " ## "), lambda t: t[:9] * 30]
    label_values = [int(rng.random() < 0.7) for _ in range(count)]
    texts = [generate_text(rng, rng.randint(2, 30)) for _ in label_values]
    return [
        t if label else rng.choice(corruptions)(t)
        for t, label in zip(texts, label_values)
    ], label_values


def test_text_features_match_hand_computed_values():
    features = compute_text_features(["Go go GO, 12345 $\nÉté.\nété.", "", "été"])
    assert dict(zip(FEATURE_NAMES, features[0])) == pytest.approx(
        {
            "characters": 27,
            "words": 6,
            "word_length": 17 / 6,
            "line_length": 25 / 3,
            "sentence_length": 3,
            "upper_case": 4 / 12,
            "digits": 5 / 27,
            "stops": 2 / 27,
            "punctuation": 1 / 27,
            "symbols": 1 / 27,
            "spaces": 4 / 27,
            "short_words": 5 / 6,
            "capitalised_words": 3 / 6,
            "distinct_words": 3 / 6,
            "doubled_words": 3 / 6,
            "commonest_word": 3 / 6,
            "closed_lines": 2 / 3,
            "distinct_lines": 2 / 3,
        }
    )
    assert (
        not features[1].any()
        and (features[2] == compute_text_features(["été"])[0]).all()
    )


def test_main_effects_learn_interval_but_xor_requires_interaction_term():
    train, test = np.random.default_rng(0).normal(size=(2, 3000, 5))

    def fit_and_evaluate(label_fn, n_pairs):
        model = fit_additive_model(train, label_fn(train).astype(int), pairs=n_pairs)
        return (
            (model.probabilities(test) > 0.5) == label_fn(test)
        ).mean(), model.terms[-1].features

    def exclusive_or(features):
        return (features[:, 1] > 0) != (features[:, 3] > 0)

    assert fit_and_evaluate(lambda features: np.abs(features[:, 2]) < 0.6, 0)[0] > 0.98
    assert fit_and_evaluate(exclusive_or, 0)[0] < 0.6
    accuracy, feature_pair = fit_and_evaluate(exclusive_or, 1)
    assert accuracy > 0.95 and feature_pair == (1, 3)


def test_scores_unseen_and_edge_case_documents(spark):
    texts, label_values = generate_labelled_texts(random.Random(1), 300)
    model = fit_quality_model(
        documents([*texts, None, "x"]), labels([*label_values, 0, None, 1])
    )
    texts, label_values = generate_labelled_texts(random.Random(2), 200)
    input_df = documents(
        [*texts, *EDGE_CASE_TEXTS, generate_text(random.Random(3), 40_000)]
    )
    scores = collect_ordered(score_quality(input_df, model), "score")
    assert (
        sum((score >= 0.7) == label for score, label in zip(scores, label_values))
        >= 196
    )
    assert all(0 <= score <= 1 for score in scores) and scores[200] == scores[201]
    assert values(score_quality(documents([]), model)) == []
    assert_preserves_columns(
        lambda df: score_quality(df, model), input_df, "statistics label"
    )


def test_handles_empty_or_single_class_labels(spark):
    input_df = documents(["Some words.", "Some words."])
    assert values(
        score_quality(input_df, fit_quality_model(input_df, labels([]))), "score"
    ) == [0.5, 0.5]
    assert (
        min(
            values(
                score_quality(input_df, fit_quality_model(input_df, labels([1, 1]))),
                "score",
            )
        )
        > 0.7
    )
