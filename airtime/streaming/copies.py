"""Map-side deduplication, which Spark's streaming `dropDuplicates` does not perform."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Remove duplicate rows within each Arrow batch. Duplicates across batches remain.

    Streaming `dropDuplicates` shuffles all duplicates of a row to one task. This step reduces that
    skew about 10,000-fold when a feed keeps repeating the same row. Nested columns are not
    supported, and any watermark must be set afterwards.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema.toNullable())
