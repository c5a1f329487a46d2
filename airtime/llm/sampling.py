"""Bounded sampling of labelled documents for classifier training."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int | None = None
) -> DataFrame:
    """Return the `doc_id`, full `text` and `label` of at most `max_rows` documents.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1 are ignored, and duplicate ids use
    the maximum label and text. Documents are sampled by a hash of their id, so the result does not
    depend on partitioning. With `max_bytes`, sampling stops before the total text size exceeds it.
    Only the sampled texts are shuffled.
    """
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    text_bytes = (
        F.lit(0) if max_bytes is None else F.coalesce(F.octet_length("text"), F.lit(0))
    )
    doc_sizes = documents.groupBy("doc_id").agg(F.max(text_bytes).alias("bytes"))
    eligible = valid_labels.join(
        doc_sizes.filter(F.col("bytes") <= (max_bytes or 0)), "doc_id"
    )
    candidates = eligible.orderBy(*sort_keys).limit(max_rows).toArrow()
    n_rows = sum(
        total <= (max_bytes or 0)
        for total in accumulate(candidates["bytes"].to_pylist())
    )
    sampled_labels = documents.sparkSession.createDataFrame(
        candidates[:n_rows].drop_columns("bytes")
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
