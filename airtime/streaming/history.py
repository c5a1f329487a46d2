"""Unbounded streaming state, stored in files instead of executor memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.sources.lake import LakeTable

_BATCH_COLUMN = "batch_no"


class HistoryTable:
    """A stream's history, deduplicated by `keys` and partitioned by each key's first micro-batch."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._keys = list(keys)
        self._table = LakeTable(spark, path, [_BATCH_COLUMN])

    def add(
        self, df: DataFrame, batch_id: int, history_filter: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Store rows with new keys; return them and the prior rows that match `history_filter`.

        No other prior rows are read, so every row of `df` must match `history_filter`. Key
        comparison is null-safe. Replaying a batch after a restart stores and returns the same rows.
        """
        batch_col = F.col(_BATCH_COLUMN)
        combined_df = df.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        if self._table.was_completed():
            combined_df = combined_df.unionByName(
                self._table.read().filter((batch_col < batch_id) & history_filter)
            )
        non_key_aggs = (
            F.min(name).alias(name)
            for name in combined_df.columns
            if name not in self._keys
        )
        unseen_df = (
            combined_df.groupBy(*self._keys)
            .agg(*non_key_aggs)
            .filter(batch_col == batch_id)
        )
        self._table.replace_periods(unseen_df, clustered=True)

        stored_df = self._table.read()
        new_df = stored_df.filter(batch_col == batch_id)
        prior_df = stored_df.filter((batch_col < batch_id) & history_filter)
        return new_df.drop(_BATCH_COLUMN), prior_df.drop(_BATCH_COLUMN)

    def read_or(self, default_df: DataFrame) -> DataFrame:
        """Read all rows, or return `default_df` if no batch has been added."""
        return self._table.read_or(default_df).drop(_BATCH_COLUMN)
