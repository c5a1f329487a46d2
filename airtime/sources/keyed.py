"""Keyed merge-on-read tables for registries, invoice lines, CRM replicas and outcome logs.

Each change is written as a delta in its own directory and merged with the base table at read time,
so write cost scales with the size of the change rather than the table. Once the deltas reach a
fraction of the base table's size they are compacted into it, so a row is rewritten only a few times
on average. All changes are idempotent.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators import changes
from airtime.operators.columns import union_by_name
from airtime.operators.joins import (
    broadcast_if_small,
    lookup_join,
    semi_join,
    anti_join,
)
from airtime.session import checkpoint, checkpoint_with_aggregate
from airtime.sources import files
from airtime.sources.lake import LakeTable

# Deltas are compacted into the base table once they exceed both this fraction of its size and
# FOLD_BYTES. Until then, they are merged into one delta whenever there are more than MOST_CHANGES.
COMPACTION_THRESHOLD = 0.25
FOLD_BYTES = 16 << 20
MOST_CHANGES = 16

_NUMBER, _REMOVED = "change_no", "is_removed"


class _MergeOnReadTable:
    """A base table at `<path>/base` with deltas at `<path>/changes`. Subclasses define the merge."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.keys = list(keys)
        sort_cols = [*keys, *sort_by]
        self._base = LakeTable(spark, f"{path}/base", partition_by, sort_cols)
        self._changes = LakeTable(
            spark, f"{path}/changes", [_NUMBER, *partition_by], sort_cols
        )

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self._base.exists()

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to `keys_df` on the key columns it has."""
        join_keys = (
            []
            if keys_df is None
            else [key for key in self.keys if key in keys_df.columns]
        )
        if join_keys:
            keys_df = broadcast_if_small(
                *checkpoint_with_aggregate(
                    keys_df.select(*join_keys).distinct(), F.count("*")
                )
            )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return lookup_join(df, keys_df, join_keys, "left_semi") if join_keys else df

        base_df = filter_by_keys(self._base.read())
        if not self._numbers():
            return base_df
        deltas_df = filter_by_keys(self._changes.read())
        merged_df = self._current(semi_join(base_df, deltas_df, self.keys), deltas_df)
        return anti_join(base_df, deltas_df, self.keys).unionByName(merged_df)

    def fold(self) -> None:
        """Compact all deltas into `<path>/base`, so that any Parquet reader can use it directly."""
        if self._numbers():
            if self._base.partition_by:
                affected_partitions = {
                    partition[1:] for partition in self._changes.partitions()
                }
                base_df = self._base.read(affected_partitions)
                deltas_df = self._changes.read()
                self._base.replace_periods(
                    self._current(base_df, deltas_df), affected_partitions
                )
            else:
                self._base.replace(self.read())
            self._changes.replace(self._changes.read().limit(0))

    def _current(self, base_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        """Apply the versioned deltas to the base rows with matching keys."""
        raise NotImplementedError

    def _as_one(self, deltas_df: DataFrame) -> DataFrame:
        """Merge the deltas into a single equivalent delta without a version number."""
        raise NotImplementedError

    def _add(self, delta_df: DataFrame) -> None:
        existing_versions = self._numbers()
        version = F.lit(max(existing_versions, default=0) + 1)
        self._changes.replace_periods(delta_df.withColumn(_NUMBER, version))
        base_bytes, delta_bytes = (
            files.size(t.spark, t.path) for t in (self._base, self._changes)
        )
        if delta_bytes > max(COMPACTION_THRESHOLD * base_bytes, FOLD_BYTES):
            self.fold()
        elif len(existing_versions) >= MOST_CHANGES:
            self._changes.replace(
                self._as_one(self._changes.read()).withColumn(_NUMBER, version)
            )

    def _numbers(self) -> set[int]:
        return {int(version) for (version,) in self._changes.partitions(depth=1)}


class AggregatingTable(_MergeOnReadTable):
    """A table that uses `reduce` to aggregate all rows ever added for a key into a single row.

    `reduce` must be insensitive to row order and duplicates, such as taking the latest row. A key
    must not move between partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        reduce: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, keys, partition_by=partition_by)
        self._reduce = reduce

    def merge(self, df: DataFrame) -> None:
        """Merge `df` into the table without reading the existing rows."""
        reduced_df = self._reduce(df)
        if self.exists():
            self._base.check_fit(reduced_df.schema)
            self._add(reduced_df)
        else:
            self._base.replace(reduced_df)

    def read_or(self, default_df: DataFrame) -> DataFrame:
        """Read the table, or return `reduce(default_df)` if it has never been written."""
        return self.read() if self.exists() else self._reduce(default_df)

    def _current(self, base_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        return self._reduce(base_df.unionByName(deltas_df.drop(_NUMBER)))

    def _as_one(self, deltas_df: DataFrame) -> DataFrame:
        return self._reduce(deltas_df.drop(_NUMBER))


class UpsertTable(_MergeOnReadTable):
    """A last-write-wins table in which the latest change to a key replaces all rows for that key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, keys, sort_by)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        if self._numbers():
            # Compact first, so an interrupted overwrite cannot apply stale deltas to the new rows.
            df = checkpoint(df)
            self.fold()
        self._base.replace(df.hint("rebalance", *self.keys))

    def replace_by_key(self, df: DataFrame, scope: DataFrame | None = None) -> None:
        """Replace all existing rows for each key in `df`, and delete keys found only in `scope`."""
        if not self.exists():
            self.replace(df)
            return
        self._base.check_fit(df.schema)
        tombstones_df = (
            (df.limit(0) if scope is None else scope).select(*self.keys).distinct()
        )
        self._add(union_by_name([df, tombstones_df.withColumn(_REMOVED, F.lit(True))]))

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and update existing ones, preserving columns that are not in `df`."""
        self._apply(
            df,
            lambda target_df, source_df: changes.upsert(
                target_df, source_df, self.keys
            ),
        )

    def insert_new(self, df: DataFrame) -> None:
        """Insert rows whose key is not yet in the table, leaving existing rows unchanged."""
        self._apply(
            df, lambda target_df, source_df: anti_join(source_df, target_df, self.keys)
        )

    def update_from(
        self, df: DataFrame, assignments: Mapping[str, str], where: Column | None = None
    ) -> None:
        """Update columns from the row of `df` with the same key, optionally filtered by `where`."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table to update at {self._base.path}")
        self._apply(
            df,
            lambda target_df, source_df: changes.update_from(
                target_df, source_df, self.keys, assignments, where
            ),
        )

    def delete_where(self, condition: Column) -> None:
        """Delete the rows for which `condition` is true."""
        keep_condition = ~condition.eqNullSafe(True)
        affected_keys_df = checkpoint(self.read().filter(condition).select(*self.keys))
        if affected_keys_df.dropna().count() == affected_keys_df.count():
            self.replace_by_key(
                self.read(affected_keys_df).filter(keep_condition), affected_keys_df
            )
        else:
            # A delta cannot match rows with null keys, so rewrite the whole table.
            self.replace(self.read().filter(keep_condition))

    def _apply(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        if self.exists():
            df = checkpoint(df)
            df = merge_fn(self.read(df), df)
        self.replace_by_key(df)

    def _current(self, base_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        return self._as_one(deltas_df).filter(F.col(_REMOVED).isNull()).drop(_REMOVED)

    def _as_one(self, deltas_df: DataFrame) -> DataFrame:
        latest_versions_df = deltas_df.groupBy(*self.keys).agg(
            F.max(_NUMBER).alias("_last")
        )
        is_superseded = F.col(_NUMBER) < F.col("_last")
        return lookup_join(
            deltas_df, latest_versions_df, self.keys, "left_anti", where=is_superseded
        ).drop(_NUMBER)
