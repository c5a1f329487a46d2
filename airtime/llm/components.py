"""Distributed connected components that never require a component to fit in one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.operators.joins import lookup_join
from airtime.session import checkpoint, checkpoint_with_aggregate

_MAX_EDGES_PER_CHUNK = 1 << 20


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` in the edge list `links` (`a`, `b`) with the minimum id in its `component`.

    The minimum node of each component is omitted from the result. Each iteration moves both
    endpoints of every edge to their smallest neighbours, which roughly halves all path lengths
    (Liu and Tarjan, 2019), and each task then contracts its local edges. The edge count never
    grows. Edges of a high-degree node are reduced before the shuffle, and its skewed joins can be
    split.
    """
    node, parent = F.col("node"), F.col("parent")
    while True:
        edges = checkpoint(
            _orient_edges(links).mapInArrow(_contract_edges, "node long, parent long")
        )
        min_parents, num_unconverged = checkpoint_with_aggregate(
            _find_min_parents(edges), F.count_if("unsettled")
        )
        if not num_unconverged:
            return min_parents.select("node", "component")
        grandparents = min_parents.select(
            node.alias("parent"), F.col("component").alias("above")
        )
        joined = lookup_join(
            lookup_join(edges, grandparents, "parent"),
            min_parents.drop("unsettled"),
            "node",
        )
        new_source = F.when(parent == F.col("component"), node).otherwise(
            F.col("component")
        )
        links = joined.select(
            new_source.alias("a"), F.coalesce("above", "parent").alias("b")
        )


def local_connected_components(
    num_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component, for an in-memory edge list `a`-`b`."""
    root = np.arange(num_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return root


def _orient_edges(links: DataFrame) -> DataFrame:
    """Direct edges from the larger `node` to the smaller `parent` and rebalance by parent."""
    node, parent = (func("a", "b").cast("long") for func in (F.greatest, F.least))
    edges = links.filter(F.col("a") != F.col("b")).select(
        node.alias("node"), parent.alias("parent")
    )
    return edges.hint("rebalance", "parent")


def _find_min_parents(edges: DataFrame) -> DataFrame:
    """Return each node's minimum parent, and whether it has other parents or is itself a parent."""
    as_parent = F.struct(
        F.col("parent").alias("node"), F.lit(None).cast("long").alias("parent")
    )
    endpoints = edges.select(F.inline(F.array(F.struct("node", "parent"), as_parent)))
    is_unconverged = (F.max("parent") > F.min("parent")) | F.bool_or(
        F.col("parent").isNull()
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("component"), is_unconverged.alias("unsettled")
    )
    return nodes.filter(F.col("component").isNotNull())


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges, in chunks of bounded size, into star graphs with the same connectivity."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_EDGES_PER_CHUNK:
            yield _build_star_edges(buffer)
            buffer = []
    if buffer:
        yield _build_star_edges(buffer)


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.stack(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    nodes, indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[local_connected_components(len(nodes), *indices.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes[nodes > roots], "parent": roots[nodes > roots]}
    )
