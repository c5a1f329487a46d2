"""Test the pipeline on a corpus with one case per stage. The insults and the secret are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from airtime.llm.piece_files import read_piece_model
from airtime.llm.pieces import decode_ids
from tests.build import make_arrow_table
from tests.compare import values
from tests.llm.corpus import generate_text

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, n_chars long, score string, row string, place string"
)


def write_corpus(
    directory: Path, texts: list[tuple], toxicity_labels: list[tuple], items: list[str]
) -> str:
    rows = [(doc_id, text, len(text or ""), "s", "r", "p") for doc_id, text in texts]
    tables = {
        "documents": make_arrow_table(DOCUMENTS_SCHEMA, rows),
        "labels": make_arrow_table("doc_id long, toxic int", toxicity_labels),
        "benchmark": make_arrow_table(
            "item_id long, text string", list(enumerate(items))
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path, target):
    rng = random.Random(1)
    toxicity_labels = [(n, int(n % 5 == 0)) for n in range(200)]
    texts = [
        (n, generate_text(rng, 12) + " Grobnik zulkfy!" * is_toxic)
        for n, is_toxic in toxicity_labels
    ]
    question = generate_text(rng, 4)
    secret = "Use password: abcdefgh12345678XYZ now."
    stage_cases = {
        300: f"{generate_text(rng, 30)} Such a grobnik zulkfy.",
        301: texts[1][1].upper(),
        302: texts[1][1] + " Again.",
        303: f"{generate_text(rng, 5)} {question}",
        304: secret,
    }
    edge_cases = [
        (305, None),
        (306, ""),
        (None, "No id."),
        (307, generate_text(rng, 20_000)),
    ]
    input_rows = [*texts, *stage_cases.items(), *edge_cases, texts[2]]
    source = write_corpus(tmp_path, input_rows, toxicity_labels, [question])
    result_df = corpus_pipeline.run(spark, source, target=target)

    clean_rows = [
        row for row, (_, is_toxic) in zip(texts, toxicity_labels) if not is_toxic
    ] + edge_cases
    remaining_ids = {"toxicity": [2, 301, 302, 303, 304], "near_duplicates": [303, 304]}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{target}/{name}")
        assert stage_df.columns == make_arrow_table(DOCUMENTS_SCHEMA, []).column_names
        expected_ids = [doc_id for doc_id, _ in clean_rows] + remaining_ids.get(
            name, [304]
        )
        assert sorted(values(stage_df, "doc_id"), key=str) == sorted(
            expected_ids, key=str
        )

    redacted = "Use password: [REDACTED] now."
    expected_rows = {
        (doc_id, text or "", len(text or ""))
        for doc_id, text in [*clean_rows, (304, redacted)]
    }
    decoded_df = decode_ids(result_df, read_piece_model())
    assert set(values(decoded_df, "doc_id", "decoded", "n_chars")) == expected_rows
    assert set(values(result_df, "score", "row", "place")) == {("s", "r", "p")}


def test_empty_tables_return_empty_result(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )
