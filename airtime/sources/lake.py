"""Parquet tables with Hive-style (`name=value`) partitioning.

Partial updates use Spark's dynamic partition overwrite: new files are staged and only committed
once every task has succeeded, so a failed job leaves the table unchanged, and unaffected
partitions are neither read nor written. A table is assumed to have one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtime.operators.changes import replace_by_key
from airtime.operators.columns import union_by_name
from airtime.operators.joins import semi_join, anti_join
from airtime.session import checkpoint_with_aggregate, setting
from airtime.sources import files

log = logging.getLogger(__name__)

MAX_ROWS_PER_FILE = 5_000_000
SCHEMA_FILE = "_schema.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Limit each task to one input file, and skip the sort by partition columns before writing.
_ONE_FILE_PER_TASK_SETTINGS = {
    "spark.sql.files.openCostInBytes": str(1 << 36),
    "spark.sql.files.maxPartitionNum": str(1 << 30),
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}

# Partition column values as they appear in directory names. A period is a prefix of such a tuple,
# for example (year, month) in a table that is also partitioned by day.
Partition = tuple[str, ...]


@dataclass(frozen=True)
class LakeTable:
    """A Parquet table at `path`, with its partition columns and sort order within files.

    The schema is stored alongside the data, so that an empty table can be read and a partition
    value such as `bcm_index=2024.10` keeps its decimal type.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    max_rows_per_file: int = MAX_ROWS_PER_FILE

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return self.was_completed() or self._has_data()

    def was_completed(self) -> bool:
        """Return whether at least one write to the table has completed."""
        return self._stored_schema() is not None

    def read(self, periods: Collection[Sequence[object]] | None = None) -> DataFrame:
        """Read the whole table, or only `periods` without listing the files of other partitions."""
        schema = self._stored_schema() or self.spark.read.parquet(self.path).schema
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        if periods is None:
            return reader.parquet(self.path).to(schema)
        paths = [path for _, path in self._folders_of(_normalize_partitions(periods))]
        return (reader.parquet(*paths) if paths else self.spark.range(0).select()).to(
            schema
        )

    def read_or(self, default_df: DataFrame) -> DataFrame:
        """Read the table, or return `default_df` if it has never been written."""
        return self.read() if self.exists() else default_df

    def append(self, df: DataFrame) -> None:
        """Append `df`, creating the table if it does not exist."""
        self.check_fit(df.schema)
        self._add_files(df)

    def replace(
        self, df: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Overwrite the whole table with `df` and read it back.

        The data is first written to a staging directory and passed to `validate`. If either step
        fails, the table is left unchanged.
        """
        files.validate_overwrite_target(self.spark, self.path, ".parquet")
        is_new = not files.list_dir(self.spark, self.path)
        if is_new and validate is None:
            self._add_files(df)
            return self.read()

        def write_staged(staging_path: str) -> None:
            staging_table = replace(self, path=staging_path)
            staging_table._add_files(df)
            if validate:
                validate(staging_table.read())

        with files.staging_folder(self.spark, self.path, write_staged) as staging_path:
            if not is_new:
                empty_writer = self._writer(
                    self.spark.range(0).select().to(df.schema.toNullable())
                )
                empty_writer.option("partitionOverwriteMode", "static").parquet(
                    self.path, "overwrite"
                )
            files.move_missing_entries(self.spark, staging_path, self.path)
        return self.read()

    def replace_periods(
        self,
        df: DataFrame,
        periods: Collection[Sequence[object]] = (),
        *,
        depth: int | None = None,
        clustered: bool = False,
    ) -> set[Partition]:
        """Overwrite the periods present in `df`, and truncate any listed `periods` absent from it.

        A period is identified by the first `depth` partition columns, by default all of them.
        Set `clustered` to skip the shuffle when `df` has been through `cluster` or comes from a
        table with the same partitioning. Returns the periods that were replaced.
        """
        depth = depth or len(self.partition_by)
        had_data = self._has_data()
        self.check_fit(df.schema)

        observation = Observation()
        partitions_agg = self._partitions_seen().alias("partitions")
        observed_df = (df if clustered else self.cluster(df)).observe(
            observation, partitions_agg
        )
        writer = self._writer(observed_df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)
        self._store_schema(df.schema)

        written = set(map(tuple, observation.get["partitions"]))
        replaced = _normalize_partitions(periods) | {
            partition[:depth] for partition in written
        }
        if had_data:
            empty_df = df.drop(*self.partition_by).limit(0)
            for partition, partition_path in self._folders_of(replaced - written):
                if partition not in written:
                    empty_df.write.mode("overwrite").parquet(partition_path)
        return replaced

    def copy_periods(
        self,
        path: str,
        periods: set[Partition],
        depth: int | None,
        omit_prefix: str | None = None,
    ) -> None:
        """Overwrite `periods` of the table at `path` with this table's data.

        Columns that start with `omit_prefix` are dropped. Each file is copied by its own task,
        which preserves row order without a sort that would spill.
        """
        df = self.read(periods)
        if omit_prefix:
            df = df.drop(*(name for name in df.columns if name.startswith(omit_prefix)))
        with ExitStack() as stack:
            for name, value in _ONE_FILE_PER_TASK_SETTINGS.items():
                stack.enter_context(setting(self.spark, name, value))
            destination = replace(self, path=path, sort_by=())
            destination.replace_periods(df, periods, depth=depth, clustered=True)

    def rewrite(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite `partitions` with `transform`, whose output must stay within those partitions."""
        if partitions:
            self.replace_periods(transform(self.read(partitions)), partitions)

    def merge(
        self, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> set[Partition]:
        """Merge `df` into the table and return the affected partitions.

        `reduce_fn` receives the union of the new rows and the existing rows of those partitions.
        If it keeps, for example, the latest row per key, the merge is idempotent.
        """
        if self.exists():
            df = union_by_name([self.read(self.partitions_of(df)), df])
        return self.replace_periods(reduce_fn(df))

    def replace_keys(self, df: DataFrame, key: str) -> set[Partition]:
        """Upsert `df` by `key`, replacing existing rows even if they are in other partitions.

        Returns the partitions that changed.
        """
        if not self.exists():
            return self.replace_periods(df)
        df, affected_partitions = self.stage(df)
        if affected_partitions:
            affected_partitions |= self.partitions_holding(df, key)
        self.rewrite(
            affected_partitions,
            lambda existing_df: replace_by_key(existing_df, df, [key]),
        )
        return affected_partitions

    def without_moved(
        self, periods: set[Partition], key: str
    ) -> tuple[DataFrame, set[Partition]]:
        """Find other periods that share a `key` with `periods`, and filter out their stale rows.

        A correction can move a row to another period, and loading only that period would duplicate
        it. Returns the remaining rows of the other periods, and those periods.
        """
        current_df = self.read(periods)
        depth = max(map(len, periods), default=0)
        other_periods = self.partitions(depth) - periods if periods else set()
        if other_periods:
            other_periods &= {
                partition[:depth]
                for partition in self.partitions_holding(current_df, key)
            }
        if other_periods:
            log.info("%s: rows have moved out of %s", self.path, sorted(other_periods))
        return anti_join(self.read(other_periods), current_df, key), other_periods

    def partitions(self, depth: int | None = None) -> set[Partition]:
        """List the existing periods by the first `depth` partition columns, by default all."""
        return {
            values
            for values, _ in self._folders(self.partition_by[:depth], lambda _: True)
        }

    def partitions_holding(self, df: DataFrame, key: str) -> set[Partition]:
        """Return the partitions that contain any `key` value in `df`.

        Only the key column is scanned, and row groups outside the key range of `df` are skipped.
        """
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        in_range_df = self.read().filter(F.col(key).between(min_key, max_key))
        return self.partitions_of(semi_join(in_range_df, df, key))

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partitions of `df` to the driver, as one small tuple each."""
        return set(map(tuple, df.select(*self._folder_values()).distinct().collect()))

    def stage(self, df: DataFrame) -> tuple[DataFrame, set[Partition]]:
        """Checkpoint `df` so its source files can be overwritten; return it and its partitions."""
        staged_df, partitions = checkpoint_with_aggregate(df, self._partitions_seen())
        return staged_df, set(map(tuple, partitions))

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition columns to avoid small files while splitting skewed partitions."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def check_fit(self, schema: StructType) -> None:
        """Raise an error unless rows with this `schema` can be written to the table."""
        stored_schema = self._stored_schema()
        if stored_schema is None:
            files.validate_overwrite_target(self.spark, self.path, ".parquet")
        elif mismatches := _column_types(stored_schema) ^ _column_types(schema):
            raise ValueError(
                f"the rows do not fit the table at {self.path}: {sorted(mismatches)}"
            )

    def _add_files(self, df: DataFrame) -> None:
        self._writer(self.cluster(df)).mode("append").parquet(self.path)
        self._store_schema(df.schema)

    def _partitions_seen(self) -> Column:
        return F.collect_set(F.array(*self._folder_values()))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.options(
            compression="snappy", maxRecordsPerFile=self.max_rows_per_file
        )
        return writer.partitionBy(*self.partition_by)

    def _folder_values(self) -> list[Column]:
        return [
            F.expr(
                f"coalesce(nullif(CAST(`{name}` AS STRING), ''), '{NULL_PARTITION}')"
            )
            for name in self.partition_by
        ]

    def _folders_of(self, periods: set[Partition]) -> list[tuple[Partition, str]]:
        """Find the existing leaf directories of `periods` without listing other periods."""
        prefixes = {period[:size] for period in periods for size in range(len(period))}

        def matches_periods(values: Partition) -> bool:
            is_in_period = any(
                values[: size + 1] in periods for size in range(len(values))
            )
            return is_in_period or values in prefixes

        return self._folders(self.partition_by, matches_periods) if periods else []

    def _folders(
        self, columns: Sequence[str], predicate: Callable[[Partition], bool]
    ) -> list[tuple[Partition, str]]:
        partition_dirs = [((), self.path)]
        for column in columns:
            children = [
                ((*values, unquote(name.partition("=")[2])), f"{path}/{name}")
                for values, path in partition_dirs
                for name in files.list_dir(self.spark, path)
                if name.startswith(f"{column}=")
            ]
            partition_dirs = [
                (values, path) for values, path in children if predicate(values)
            ]
        return partition_dirs

    def _stored_schema(self) -> StructType | None:
        """Read the schema file; return None if it is missing or an interrupted run left it empty."""
        path = f"{self.path}/{SCHEMA_FILE}"
        schema_json = files.exists(self.spark, path) and files.read_text(
            self.spark, path
        )
        return StructType.fromJson(json.loads(schema_json)) if schema_json else None

    def _store_schema(self, schema: StructType) -> None:
        if not self.was_completed():
            files.write_text(
                self.spark, f"{self.path}/{SCHEMA_FILE}", schema.toNullable().json()
            )

    def _has_data(self) -> bool:
        names = files.list_dir(self.spark, self.path)
        return any(files.is_spark_output(name, ".parquet") for name in names)


@dataclass(frozen=True)
class Replica:
    """A secondary copy of a lake table, without the columns that start with `omit_prefix`."""

    path: str
    omit_prefix: str | None = None
    optional: bool = False


def publish(
    table: LakeTable,
    df: DataFrame,
    replicas: Iterable[Replica] = (),
    *,
    periods: Collection[Sequence[object]] = (),
    depth: int | None = None,
    clustered: bool = False,
) -> dict[str, str]:
    """Overwrite periods of `table` with `df`, then copy those periods to each replica.

    `df` is computed once; replicas are copied from the written files. Failures of optional
    replicas are logged instead of raised, and returned as a mapping from path to error message.
    """
    replaced = table.replace_periods(df, periods, depth=depth, clustered=clustered)
    failures = {}
    for replica in replicas:
        try:
            table.copy_periods(replica.path, replaced, depth, replica.omit_prefix)
        except (PySparkException, Py4JJavaError, ValueError) as error:
            if not replica.optional:
                raise
            failures[replica.path] = str(error)
            log.warning(
                "the optional copy at %s was not written: %s", replica.path, error
            )
    return failures


def _normalize_partitions(periods: Iterable[Sequence[object]]) -> set[Partition]:
    return {
        tuple(NULL_PARTITION if value is None else str(value) for value in period)
        for period in periods
    }


def _column_types(schema: StructType) -> set[str]:
    return {field.simpleString() for field in schema}
