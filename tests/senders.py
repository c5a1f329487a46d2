"""A fake sender that records the batches it receives from executors."""

import json
import uuid
from collections.abc import Callable
from pathlib import Path

from airtime.sources.delivery import Sender


def make_recording_sender(
    output_dir: Path, refuses: Callable[[dict], bool] = lambda _: False
) -> Sender:
    """Return a sender that writes each batch to `output_dir`, or raises if any record matches `refuses`."""
    output_dir.mkdir()

    def send(action, records):
        if any(refuses(record.fields) for record in records):
            raise RuntimeError("refused")
        batch = [record.fields for record in records]
        (output_dir / f"{uuid.uuid4()}.json").write_text(json.dumps(batch, default=str))
        return [f"id-{record.key}" for record in records]

    return send


def read_received_records(output_dir: Path) -> list[dict]:
    """Return the records accepted by a sender created with `make_recording_sender`."""
    return [
        fields
        for path in output_dir.iterdir()
        for fields in json.loads(path.read_text())
    ]
