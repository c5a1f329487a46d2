"""Root resolution for parent-child hierarchies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.operators.columns import union_by_name
from airtime.operators.joins import flag_matches, lookup_join, semi_join
from airtime.session import checkpoint, checkpoint_with_aggregate


def resolve_roots(
    edges_df: DataFrame, node_column: str, parent_column: str
) -> DataFrame:
    """Return each node's `root` ancestor and its `depth` below that root.

    `edges_df` has one row per node. `lineage` is `rooted` if the root has no parent, `broken` if
    its parent is not a node, and `loop`, with null root and depth, if the chain enters a cycle.

    Uses pointer jumping, so a chain of n edges takes about log2(n) iterations. If an iteration
    resolves no node, all remaining nodes are in or lead to a cycle.
    """
    is_pending = F.col("lineage").isNull()
    initial_df = _init_pointers(
        edges_df.select(F.col(node_column).alias("node"), parent_column), parent_column
    )
    state_df, pending_count = checkpoint_with_aggregate(
        initial_df, F.count_if(is_pending)
    )
    roots_df = state_df.filter(~is_pending)
    pending_df = state_df.filter(is_pending)

    # Most nodes have no children, so iterate over only the roots that another node points to.
    referenced_roots_df = checkpoint(semi_join(roots_df, pending_df, {"node": "root"}))
    resolved_dfs, previous_count = [], None
    while pending_count and pending_count != previous_count:
        advanced_df = _jump_pointers(
            pending_df, union_by_name([referenced_roots_df, *resolved_dfs, pending_df])
        )
        previous_count = pending_count
        state_df, pending_count = checkpoint_with_aggregate(
            advanced_df, F.count_if(is_pending)
        )
        resolved_dfs.append(state_df.filter(~is_pending))
        pending_df = state_df.filter(is_pending)

    cycles_df = pending_df.select("node", F.lit("loop").alias("lineage"))
    return union_by_name([roots_df, *resolved_dfs, cycles_df]).withColumnRenamed(
        "node", node_column
    )


def _init_pointers(edges_df: DataFrame, parent_column: str) -> DataFrame:
    edges_df = flag_matches(
        edges_df,
        edges_df.select(F.col("node").alias(parent_column)),
        parent_column,
        "goes_on",
    )
    parent_exists = F.col("goes_on")
    return edges_df.select(
        "node",
        F.when(F.col(parent_column).isNull(), "rooted")
        .when(~parent_exists, "broken")
        .alias("lineage"),
        F.when(parent_exists, F.col(parent_column))
        .otherwise(F.col("node"))
        .alias("root"),
        parent_exists.cast("bigint").alias("depth"),
    )


def _jump_pointers(pending_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        pending_df, targets_df, {"root": "node"}, "inner", suffix="_ahead"
    )
    return joined_df.select(
        "node",
        F.col("lineage_ahead").alias("lineage"),
        F.col("root_ahead").alias("root"),
        (F.col("depth") + F.col("depth_ahead")).alias("depth"),
    )
