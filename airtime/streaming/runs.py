"""Helpers for reading file streams and starting restartable streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airtime.session import resolve_output_dir, setting
from airtime.sources.lake import LakeTable
from airtime.sources.tables import SCHEMAS

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class FileStreamSource:
    """Configuration for streaming Parquet files from one directory per table under `inbox`.

    `every` is a trigger interval such as `5 minutes`. If unset, the query processes the available
    files and stops, which suits a scheduled job. `partitions` overrides the session's shuffle
    partition count, which is sized for full tables; a stateful query keeps its first run's value.
    """

    inbox: str
    every: str | None = None
    files_per_batch: int | None = None
    partitions: int | None = None


class StreamRun:
    """A streaming job's source and the shared `folder` that holds its tables and checkpoint."""

    def __init__(
        self, spark: SparkSession, arrivals: FileStreamSource, target: str | None
    ):
        self.spark = spark
        self.arrivals = arrivals
        self.folder = resolve_output_dir(spark, target, "stream")
        self.table = f"{self.folder}/table"

    def read(self, table_name: str) -> DataFrame:
        """Read a raw table's incoming files as a stream, using its declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[table_name])
        if self.arrivals.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.arrivals.files_per_batch)
        return reader.parquet(f"{self.arrivals.inbox}/{table_name}")

    def for_each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch to `write_batch`, which must be idempotent across restarts."""
        return self.for_each_numbered_batch(
            df, lambda batch_df, _: write_batch(batch_df), mode
        )

    def for_each_numbered_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Like `for_each_batch`, but also pass the increasing batch ID, which a replay reuses."""
        return self._start(df.writeStream.outputMode(mode).foreachBatch(write_batch))

    def append(self, df: DataFrame) -> StreamingQuery:
        """Append the stream to the output table with exactly-once semantics."""
        return self._start(df.writeStream.format("parquet").option("path", self.table))

    def snapshot(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize a static table for this run to avoid recomputing it in every micro-batch."""
        return LakeTable(self.spark, f"{self.folder}/{name}", partition_by).replace(df)

    def nothing_like(self, stream_df: DataFrame) -> DataFrame:
        """Return an empty batch DataFrame with the stream's schema, for runs with no input yet."""
        return self.spark.range(0).select().to(stream_df.schema.toNullable())

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        interval = self.arrivals.every
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).trigger(**trigger)

        # A streaming query copies the session config at startup, so a temporary override is enough.
        partitions = self.arrivals.partitions or self.spark.conf.get(
            _SHUFFLE_PARTITIONS_KEY
        )
        with setting(self.spark, _SHUFFLE_PARTITIONS_KEY, str(partitions)):
            return writer.start()
