"""Readers for the corpus tables, each stored at `<source>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `embeddings`, `pages` or `conversations` by name."""
    return spark.read.parquet(f"{str(source).rstrip('/')}/{name}.parquet")


def read_labels(spark: SparkSession, source: str, column: str) -> DataFrame:
    """Read `doc_id` and `column` from the `labels` table, aliasing `column` to `label`."""
    return read_table(spark, source, "labels").select(
        "doc_id", F.col(column).alias("label")
    )
