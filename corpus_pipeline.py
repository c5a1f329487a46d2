"""From raw documents to training tokens.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
All stages except the last preserve their input columns. See each operator for how it handles null
IDs, null texts, duplicate rows and extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.columns import unique_column_name
from airtime.llm.decontamination import drop_contaminated
from airtime.llm.jaccard import drop_near_duplicates
from airtime.llm.piece_files import read_piece_model
from airtime.llm.pieces import encode_texts
from airtime.llm.secrets import learn_corpus_formats, redact_secrets
from airtime.llm.tables import read_labels, read_table
from airtime.llm.toxicity import drop_toxic, fit_toxicity_model
from airtime.session import build_session, resolve_output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled corpus."""
    corpus = read_table(spark, sf_dir, "documents")
    labels = read_labels(spark, sf_dir, "toxic")
    return drop_toxic(docs, fit_toxicity_model(corpus, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and adjust `n_chars` by the change in length."""
    length_col = unique_column_name(docs, "length_before")
    masked = redact_secrets(
        docs.withColumn(length_col, F.length("text")), learn_corpus_formats(docs)
    )
    if "n_chars" in docs.columns:
        length_delta = F.zeroifnull(F.length("text") - F.col(length_col))
        masked = masked.withColumn("n_chars", F.col("n_chars") + length_delta)
    return masked.drop(length_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with EOS-terminated SentencePiece `ids` and their count, `n_tokens`."""
    encoded = encode_texts(docs, read_piece_model())
    return encoded.withColumn("n_tokens", F.size("ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, *, target: str | None = None) -> DataFrame:
    """Apply `STAGES` to the `documents` table and return the final stage's output.

    Each output is written as Parquet to `<target>/<stage>`, which must not exist, and read back.
    """
    output_dir = resolve_output_dir(spark, target, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Parse command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--source", required=True, help="the folder of the corpus tables"
    )
    parser.add_argument(
        "--target", required=True, help="a new folder for the stages' results"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.source, target=args.target)


if __name__ == "__main__":
    main()
