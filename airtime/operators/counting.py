"""Collect row counts during a write without a second pass over the data."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class RowCounter:
    """Count rows at one point in a query plan. Use for reporting only, not to compute results."""

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Return `df` with an observation that counts its rows during the first action."""
        return df.observe(self._observation, F.count("*").alias("rows"))

    @property
    def rows(self) -> int | None:
        """The row count, or None if Spark pruned that part of the plan because it was empty."""
        try:
            return self._observation.get.get("rows")
        except Py4JJavaError:
            return None
