"""A persistent progress log that lets a job resume after a failure."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airtime.sources import files


@dataclass(frozen=True)
class Journal:
    """An append-only log, stored as a directory with one numbered JSON file per entry.

    An entry truncated by an interrupted write is ignored, so its step is treated as incomplete.
    """

    spark: SparkSession
    path: str

    def add(self, entry: dict) -> None:
        """Append an entry."""
        filename = f"{len(self._names()):08d}.json"
        files.write_text(
            self.spark, f"{self.path}/{filename}", json.dumps(entry) + "\n"
        )

    def entries(self) -> list[dict]:
        """Return all complete entries, oldest first."""
        return [entry for entry in map(self._entry, self._names()) if entry]

    def last(self) -> dict | None:
        """Return the latest complete entry, or None if there is none."""
        return next(filter(None, map(self._entry, reversed(self._names()))), None)

    def read(self, schema: str) -> DataFrame:
        """Read the entries as a DataFrame with the given schema."""
        if not self._names():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).json(self.path, mode="DROPMALFORMED")

    def _names(self) -> list[str]:
        return [
            name
            for name in files.list_dir(self.spark, self.path)
            if name.endswith(".json")
        ]

    def _entry(self, filename: str) -> dict | None:
        text = files.read_text(self.spark, f"{self.path}/{filename}")
        return json.loads(text) if text.endswith("\n") else None
