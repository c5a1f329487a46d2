"""Test sentence-level toxicity scores learned from document labels. The insults are synthetic."""

import math
import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airtime.llm.queries import quality_scores, toxicity_scores
from airtime.llm.sampling import sample_labelled_documents
from airtime.llm.toxicity import (
    SentenceBatch,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.build import make_df
from tests.compare import records, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    collect_ordered,
    labels,
    generate_text,
    table,
)
from tests.llm.corpus import words as plain_words


def generate_toxic_text(rng: random.Random) -> str:
    first, second, *rest = plain_words(rng, 6)
    return f"Grobnik{first} {' '.join(rest)} zulkfy{second}!"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    label_values = [int(n % 5 == 0) for n in range(500)]
    texts = [
        f"{generate_text(rng, 5)} {generate_toxic_text(rng) * label} {generate_text(rng, 5)}"
        for label in label_values
    ]
    return fit_toxicity_model(
        documents([*texts, None, "", "x"]), labels([*label_values, 1, 0, None, 1])
    )


def test_splits_sentences_on_terminal_punctuation_and_newlines():
    texts = ["One 2.5 two. Three?! four\nfünf。六", "", "... last"]
    batch = SentenceBatch(texts)
    sentences = [
        texts[n][start:end] for n, start, end in zip(batch.text, batch.start, batch.end)
    ]
    assert sentences == ["One 2.5 two.", "Three?!", "four", "fünf。", "六", "last"]


def test_locates_toxic_sentence_in_unseen_documents(model):
    rng = random.Random(2)
    toxic_sentences = [[generate_toxic_text(rng)] * (n % 2) for n in range(100)]
    texts = [
        " ".join(["É🙂.", generate_text(rng, 8), *sentences, generate_text(rng, 3)])
        for sentences in toxic_sentences
    ]
    scored_df = score_toxicity(documents(texts), model)
    spans = collect_ordered(scored_df, "offending")
    assert [
        [t[s["start"] : s["end"]] for s in doc_spans]
        for t, doc_spans in zip(texts, spans)
    ] == toxic_sentences
    assert values(drop_toxic(documents(texts), model), "doc_id") == list(
        range(0, 100, 2)
    )


def test_detects_single_insults_when_trained_only_on_pairs(spark):
    rng = random.Random(4)
    insults = ["grob", "zulk", "fyxx", "qoch"]
    label_values = [int(n % 3 == 0) for n in range(900)]
    insult_pairs = [" ".join(rng.sample(insults, 2)) * label for label in label_values]
    texts = [
        f"{generate_text(rng, 5)} {pair} {generate_text(rng, 5)}"
        for pair in insult_pairs
    ]
    fitted_model = fit_toxicity_model(documents(texts), labels(label_values))
    unseen_df = documents([f"Muna {word} peri." for word in [*insults, "soso"]])
    assert values(drop_toxic(unseen_df, fitted_model), "text") == ["Muna soso peri."]


def test_document_score_is_noisy_or_of_sentence_scores(model):
    sentences = ["Grobnik bade.", "Kilo muna.", "Zulkfy peri."]
    *sentence_scores, doc_score = collect_ordered(
        score_toxicity(documents([*sentences, " ".join(sentences)]), model), "score"
    )
    assert doc_score == pytest.approx(
        1 - math.prod(1 - score for score in sentence_scores)
    )


def test_flags_final_toxic_sentence_in_long_text_without_false_positives(model):
    rng = random.Random(3)
    clean_text = generate_text(rng, 40_000)
    toxic_text = f"{clean_text} {generate_toxic_text(rng)}"
    clean_spans, toxic_spans = collect_ordered(
        score_toxicity(documents([clean_text, toxic_text]), model), "offending"
    )
    assert clean_spans == [] and [span["end"] for span in toxic_spans] == [
        len(toxic_text)
    ]


def test_scores_edge_case_documents(model):
    scores = collect_ordered(score_toxicity(documents(EDGE_CASE_TEXTS), model), "score")
    assert scores[:5] == [0] * 5 and all(0 <= score < 0.5 for score in scores)
    assert values(score_toxicity(documents([]), model)) == []
    assert_preserves_columns(
        lambda df: score_toxicity(df, model), documents(["a"]), "fields label"
    )
    assert_preserves_columns(
        lambda df: drop_toxic(df, model), documents(["a"]), "score offending row"
    )


@pytest.mark.parametrize("marks", [[], [0, 0]])
def test_scores_are_zero_without_toxic_training_examples(spark, marks):
    input_df = documents(["Some words.", "Other words."])
    assert values(
        score_toxicity(input_df, fit_toxicity_model(input_df, labels(marks))), "score"
    ) == [0, 0]


def test_sampling_respects_limits_regardless_of_partitioning(spark):
    input_df = documents(["x" * 10] * 100 + ["x" * 1000]).union(
        documents(["x" * 10] * 50)
    )
    labels_df = labels([1] * 200).union(
        make_df("doc_id long, label int", (None, 1), (3, 0), (4, 7))
    )
    assert (
        len(set(values(sample_labelled_documents(input_df, labels_df, 30), "doc_id")))
        == 30
    )
    sampled_rows = values(sample_labelled_documents(input_df, labels_df, 200, 205))
    assert len(sampled_rows) == 20
    assert sampled_rows == values(
        sample_labelled_documents(input_df.repartition(7), labels_df, 200, 205)
    )


@pytest.mark.parametrize(
    "job, column, folds, fold, accuracy",
    [(toxicity_scores, "toxic", 5, 0, 0.95), (quality_scores, "quality", 4, 2, 0.95)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample, tmp_path, job, column, folds, fold, accuracy
):
    rows = table(sample, "labels")
    held_out = [
        row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
    ]
    predictions = {row["doc_id"]: row for row in records(job(spark, sample))}
    assert [row for row in rows if predictions[row["doc_id"]]["held_out"]] == held_out
    n_correct = sum(
        predictions[row["doc_id"]]["predicted"] == row[column] for row in held_out
    )
    assert n_correct >= accuracy * len(held_out)

    for row in held_out:
        row[column] = 1 - row[column]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert {
        row["doc_id"]: row for row in records(job(spark, str(tmp_path)))
    } == predictions
