"""Shared similarity search helpers that turn tile comparisons into link counts and components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.components import connected_components, local_connected_components
from airtime.operators.joins import lookup_join
from airtime.session import checkpoint

# Per duplicate group and tile comparison: the number of linked rows and the smallest reachable id.
LINK_SUMMARY_SCHEMA = "key string, first_id long, links long, root long"


def summarise_links(groups: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Aggregate links between rows `left` and `right` of `groups` (`key`, `first_id`, `copies`).

    Returns one `LINK_SUMMARY_SCHEMA` row per linked group, regardless of the number of pairs.
    """
    copies = groups["copies"].to_numpy()
    ids = groups["first_id"].to_numpy()
    n_links = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    component = local_connected_components(len(ids), left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, component, ids)
    summary = {"links": n_links.astype(np.int64), "root": min_ids[component]}
    return pa.table({"key": groups["key"], "first_id": ids, **summary}).filter(
        n_links > 0
    )


def with_components(
    df: DataFrame, id_col: str, groups: DataFrame, summary: DataFrame
) -> DataFrame:
    """Replace the `key` column of `df` with `n_links`, `component_id` and `kept`.

    Each row has its id in `id_col` and the `key` of its duplicate group (null if it cannot link).
    `groups` has each key's `first_id` and `copies` count; `summary` follows `LINK_SUMMARY_SCHEMA`.
    """
    summary = checkpoint(summary)
    intra_group_counts = groups.select(
        "key", "first_id", (F.col("copies") - 1).alias("links")
    )
    partial_counts = intra_group_counts.unionByName(summary.drop("root"))
    link_counts = partial_counts.groupBy("key", "first_id").agg(
        F.sum("links").alias("links")
    )
    salted = df.withColumn("key", F.coalesce("key", F.col(id_col).cast("string")))
    members = checkpoint(lookup_join(salted, link_counts, "key"))

    edges = members.select(id_col, "first_id").union(summary.select("first_id", "root"))
    assigned = lookup_join(
        members, connected_components(edges.toDF("a", "b")), {id_col: "node"}
    )
    return assigned.select(
        *df.drop("key").columns,
        F.zeroifnull("links").alias("n_links"),
        F.coalesce("component", id_col).alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )
