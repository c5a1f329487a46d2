"""Send records from the executors to an external system in size-limited batches.

The caller supplies the sender, so this module is transport-agnostic. A retried task resends its
records, so each record has a stable idempotency key that the receiver can use to deduplicate.
"""

import hashlib
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from airtime.functions import ColumnOrName
from airtime.operators.joins import anti_join
from airtime.session import checkpoint
from airtime.sources.keyed import UpsertTable

# Maximum number of records per call, by action.
BATCH_SIZES = {"insert": 500, "update": 200}

# Backoff in seconds before each retry when the receiver is unreachable.
RETRY_DELAYS = (1, 5, 25)

OUTCOME_COLUMNS = ("outcome", "error_text", "remote_id", "batch_id")


class Record(NamedTuple):
    """An outgoing record: an idempotency key and values keyed by the receiver's field names."""

    key: str
    fields: dict[str, object]


# Takes an action and a batch, and returns the remote ID of each record. Raises `OSError` (which
# includes connection errors and timeouts) if the receiver is unreachable, or any other exception
# if the batch is rejected.
Sender = Callable[[str, Sequence[Record]], Sequence[str]]


def make_dry_run_sender(required_fields: Mapping[str, str] | None = None) -> Sender:
    """Create a no-op sender that returns IDs derived from the record keys.

    `required_fields` maps each field to the error message raised when its value is null.
    """

    def send(action: str, records: Sequence[Record]) -> list[str]:
        for record in records:
            for name, error_message in (required_fields or {}).items():
                if name in record.fields and record.fields[name] is None:
                    raise ValueError(error_message)
        return [f"dry-run-{record.key}" for record in records]

    return send


def record_key(*cols: ColumnOrName) -> Column:
    """Build a deterministic idempotency key by hashing `cols`."""
    key_json = F.to_json(
        F.struct(*cols), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    return F.substring(F.sha2(key_json, 256), 1, 32)


def send_records(
    records: DataFrame,
    sender: Sender,
    batch_sizes: Mapping[str, int] = BATCH_SIZES,
    pauses: Sequence[float] = RETRY_DELAYS,
) -> DataFrame:
    """Eagerly send `records` and return them with outcome columns in place of the payload.

    Each record needs a `record_key`, a `sync_action` and a `payload` struct. Records are batched by
    action, and by `stage` if that column exists. A rejected batch is split in half recursively to
    isolate the bad records, so the others still succeed. If the receiver is unreachable, the call
    is retried after each delay in `pauses`; the task then marks its remaining records as failed
    without further calls. The outcomes are checkpointed, so reading them does not resend anything.
    """
    outcome_fields = [StructField(name, StringType()) for name in OUTCOME_COLUMNS]
    schema = StructType([*records.drop("payload").schema, *outcome_fields])
    arrow_schema = to_arrow_schema(schema)

    def send_partition(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        retrying_sender = _RetryingSender(sender, pauses)
        for action, batch in _iter_batches(rows, batch_sizes):
            batch_records = [Record(row["record_key"], row["payload"]) for row in batch]
            digest = hashlib.sha256(
                "".join(record.key for record in batch_records).encode()
            )
            batch_id = f"{action}-{digest.hexdigest()[:24]}"
            for row, result in zip(
                batch, retrying_sender.send(action, batch_records), strict=True
            ):
                row.update(result, batch_id=batch_id)
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    return checkpoint(records.mapInArrow(send_partition, schema))


def deliver_once(
    records: DataFrame, sender: Sender, outcome_table: UpsertTable
) -> DataFrame:
    """Send the records not yet marked as sent in `outcome_table`, and upsert their outcomes.

    Returns the outcomes of this call. Previously failed records are retried.
    """
    if outcome_table.exists():
        sent_df = outcome_table.read().where(F.col("outcome") == "sent")
        records = anti_join(records, sent_df, "record_key")
    outcomes = send_records(records, sender)
    outcome_table.replace_by_key(outcomes)
    return outcomes


def summarize_outcomes(
    outcomes: DataFrame, group_by: Sequence[str] = ("batch_id", "sync_action")
) -> DataFrame:
    """Count successes and failures by the `group_by` columns (per batch by default)."""
    return outcomes.groupBy(*group_by).agg(
        F.count_if(F.col("outcome") == "sent").alias("successes"),
        F.count_if(F.col("outcome") == "failed").alias("failures"),
    )


def _iter_batches(
    rows: Iterable[dict], batch_sizes: Mapping[str, int]
) -> Iterator[tuple[str, list[dict]]]:
    buffers: dict[tuple, list[dict]] = {}
    for row in rows:
        action, _ = batch_key = row["sync_action"], row.get("stage")
        buffers.setdefault(batch_key, []).append(row)
        if len(buffers[batch_key]) >= batch_sizes[action]:
            yield action, buffers.pop(batch_key)
    yield from ((action, batch) for (action, _), batch in buffers.items())


class _RetryingSender:
    """Per-task sender wrapper with retries. Once they are exhausted, later calls fail fast."""

    def __init__(self, sender: Sender, pauses: Sequence[float]):
        self.sender, self.pauses = sender, pauses
        self.outage: OSError | None = None

    def send(self, action: str, records: Sequence[Record]) -> list[dict]:
        try:
            remote_ids = self._call(action, records)
        except Exception as error:
            if self.outage or len(records) == 1:
                return [{"outcome": "failed", "error_text": str(error)}] * len(records)
            mid = len(records) // 2
            return self.send(action, records[:mid]) + self.send(action, records[mid:])
        return [{"outcome": "sent", "remote_id": remote_id} for remote_id in remote_ids]

    def _call(self, action: str, records: Sequence[Record]) -> Sequence[str]:
        last_error = self.outage
        for delay in () if last_error else (0, *self.pauses):
            time.sleep(delay)
            try:
                return self.sender(action, records)
            except OSError as error:
                last_error = error
        self.outage = last_error
        raise ConnectionError(f"the receiver cannot be reached: {last_error}")
