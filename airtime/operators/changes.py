"""Working out and applying differences between two tables."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions import ColumnOrName
from airtime.operators.columns import union_by_name
from airtime.operators.joins import JoinKeys, lookup_join, anti_join

# The time that stands in for "never updated".
DEFAULT_UPDATED_AT = datetime(1990, 1, 1, tzinfo=UTC)


def coalesce_updated_at(updated: ColumnOrName) -> Column:
    """An update time, with a missing one older than any real one."""
    return F.coalesce(updated, F.lit(DEFAULT_UPDATED_AT))


def high_water_mark(updated: ColumnOrName) -> Column:
    """Aggregate: the latest update time, from which the next sync can start."""
    return coalesce_updated_at(F.max(updated))


def build_change_set(
    records: DataFrame,
    copies: DataFrame,
    on: JoinKeys,
    copy_id: str,
    versions: tuple[str, str] | None = None,
) -> DataFrame:
    """What another system needs to bring its `copies` of `records` up to date.

    A record without a copy gives one row whose `sync_action` is `insert`. Each copy gives an
    `update` carrying its `copy_id`. If `versions` names the record's and the copy's update times,
    only strictly older copies do. Nothing is ever deleted.

    Updates come from an inner join, because only that can be split where a record has many copies.
    """
    updates = lookup_join(records, copies, on, "inner")
    if versions:
        ours, theirs = versions
        updates = updates.filter(
            coalesce_updated_at(ours) > coalesce_updated_at(theirs)
        ).drop(theirs)
    action = F.when(F.col(copy_id).isNull(), "insert").otherwise("update")
    return union_by_name([updates, anti_join(records, copies, on)]).withColumn(
        "sync_action", action
    )


def filter_new_or_changed(
    source: DataFrame, loaded: DataFrame, key: str, updated: str, loaded_at: str
) -> DataFrame:
    """The `source` rows whose key is not `loaded`, or that were updated after it was loaded.

    Each key is held against its own load time, not the table's latest, so a load that stopped
    halfway hides nothing from the next one. `was_loaded` tells the two kinds apart.
    """
    marks = loaded.groupBy(key).agg(
        coalesce_updated_at(F.min(loaded_at)).alias("_loaded_at")
    )
    marked = lookup_join(source, marks, key).withColumn(
        "was_loaded", F.col("_loaded_at").isNotNull()
    )
    is_due = ~F.col("was_loaded") | (F.col(updated) > F.col("_loaded_at"))
    return marked.filter(is_due).drop("_loaded_at")


def resolve_lookup(
    children: DataFrame, parents: DataFrame, keys: Sequence[str], parent_id: str
) -> DataFrame:
    """Find each child's parent, but only where exactly one fits.

    Adds the number of `candidates`, the `outcome` (`linked`, `missing` or `ambiguous`) and the
    `parent_id` column of a linked child.
    """
    counted = parents.groupBy(*keys).agg(
        F.count("*").alias("candidates"), F.min(parent_id).alias(parent_id)
    )
    candidates = F.coalesce("candidates", F.lit(0))
    outcome = F.when(candidates == 0, "missing").when(candidates == 1, "linked")
    return lookup_join(children, counted, keys).withColumns(
        {
            "candidates": candidates,
            "outcome": outcome.otherwise("ambiguous"),
            parent_id: F.when(candidates == 1, F.col(parent_id)),
        }
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `source`, which has one row per key, into `target`.

    Matched rows take the source's columns, nulls included, and keep their others. New keys are
    inserted with nulls in the columns that the source lacks.
    """
    unknown = sorted(set(source.columns) - set(target.columns))
    if unknown:
        raise ValueError(f"the target has no columns named {unknown}")
    incoming = source.select(*keys, F.struct(*source.columns).alias("_new"))
    new = F.col("_new")
    supplied = {
        name: F.when(new.isNotNull(), new[name]).otherwise(F.col(name))
        for name in source.columns
        if name not in keys
    }
    return (
        target.join(incoming, list(keys), "full")
        .withColumns(supplied)
        .select(*target.columns)
    )


def replace_by_key(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    scope: DataFrame | None = None,
) -> DataFrame:
    """Drop the `target` rows of each key in `source`, or in a wider `scope`, and add `source`."""
    return anti_join(target, source if scope is None else scope, keys).unionByName(
        source
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    assign: Mapping[str, str],
    where: Column | None = None,
) -> DataFrame:
    """A joined update from `source`, which has one row per key.

    `assign` maps target columns to the source columns they take. Only target rows that have a
    source row and satisfy `where` change.
    """
    values = F.struct(*(F.col(theirs).alias(ours) for ours, theirs in assign.items()))
    joined = lookup_join(target, source.select(*keys, values.alias("_new")), keys)
    new = F.col("_new")
    applies = new.isNotNull() if where is None else new.isNotNull() & where
    updated = {
        name: F.when(applies, new[name]).otherwise(F.col(name)) for name in assign
    }
    return joined.withColumns(updated).drop("_new")
