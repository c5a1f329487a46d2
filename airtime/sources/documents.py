"""Write named CSV documents, such as statements, from the executors.

Spark's built-in writers generate their own file names and use one schema for all files. Here Spark
only partitions and sorts the rows, and each task writes its own files. Every document is a
directory of numbered part files, which keeps files easy to open and lets large documents be written
in parallel. Each file is written atomically, and a task retry or later run overwrites it.
"""

import csv
import hashlib
import io
import posixpath
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from airtime.session import checkpoint
from airtime.sources import files
from airtime.sources.task_files import resolve_filesystem, replacing

ROWS_PER_FILE = 50_000

# File systems reject longer names.
MAX_FILENAME_BYTES = 255

# Replaces the contents of a file that is no longer part of its document.
WITHDRAWAL_NOTICE = "Withdrawn: this file is no longer valid.\r\n"

_REPORTS_PER_BATCH = 10_000

# Maps (layout, section) to its display headers.
Headings = Mapping[tuple[str, str], Sequence[str]]


def write_document_files(
    df: DataFrame,
    output_dir: str,
    keys: Sequence[str],
    path_cols: Sequence[str],
    headings: Headings,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Eagerly write the documents and return a manifest with one row per part.

    Each input row has its document's `keys`, `layout` and `path_cols` (destination paths relative
    to `output_dir`), plus its own 1-based `row_no`, `section`, string `cells` and `is_footer`.
    Each section starts with its name and headings.

    Each manifest row has the `keys`, the written `files` relative to `output_dir`, and `rows`, the
    row count per section excluding footers.
    """
    root_uri = files.qualify_path(df.sparkSession, output_dir)
    part_col = F.ceil(F.col("row_no") / rows_per_file).alias("part")
    parts_df = df.select(
        *keys, *path_cols, part_col, "layout", "row_no", "section", "cells", "is_footer"
    )
    sorted_df = parts_df.repartition(*keys, "part").sortWithinPartitions(
        *keys, "row_no"
    )
    manifest_schema = f"{parts_df.select(*keys).schema.toDDL()}, files array<string>, rows map<string, long>"

    def write_files(chunks: Iterable[pd.DataFrame]) -> Iterator[tuple]:
        fs, base_path = resolve_filesystem(root_uri)
        sorted_rows = (row for chunk in chunks for row in chunk.itertuples())
        for (*key_values, part_number), group in groupby(
            sorted_rows, attrgetter(*keys, "part")
        ):
            first, *rest = group
            csv_text, row_counts = _render_csv([first, *rest], headings)
            names = [
                file_name(getattr(first, column), part_number) for column in path_cols
            ]
            for name in names:
                fs.create_dir(posixpath.dirname(f"{base_path}/{name}"))
                with replacing(fs, f"{base_path}/{name}") as file:
                    file.write(csv_text.encode())
            yield *key_values, names, dict(row_counts)

    def write_partition(chunks: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for manifest_rows in batched(write_files(chunks), _REPORTS_PER_BATCH):
            yield pd.DataFrame(manifest_rows, columns=[*keys, "files", "rows"])

    return checkpoint(sorted_df.mapInPandas(write_partition, manifest_schema))


def withdraw_files(files_df: DataFrame, output_dir: str) -> None:
    """Overwrite each `file` listed in `files_df` with `WITHDRAWAL_NOTICE`.

    Files are never deleted, so anyone following an old link sees that it is no longer valid.
    Missing files and names that `write_document_files` could not have generated are skipped.
    """
    root_uri = files.qualify_path(files_df.sparkSession, output_dir)

    def withdraw_partition(rows: Iterable[Row]) -> None:
        fs, base_path = resolve_filesystem(root_uri)
        for (name,) in rows:
            if _is_part_file(name) and fs.get_file_info(f"{base_path}/{name}").is_file:
                with replacing(fs, f"{base_path}/{name}") as file:
                    file.write(WITHDRAWAL_NOTICE.encode())

    files_df.select("file").foreachPartition(withdraw_partition)


def file_name(path: str, part_number: int = 1) -> str:
    """Return the path of a document's part file, relative to the output directory.

    A path segment that is too long, empty or only dots (such as `..`) is replaced with its prefix
    plus a hash.
    """
    return "/".join(
        [*map(_shorten_path_segment, path.split("/")), f"part-{part_number:05d}.csv"]
    )


def _is_part_file(name: str) -> bool:
    path, _, suffix = name.rpartition("/part-")
    part_number = suffix.removesuffix(".csv")
    return part_number.isdecimal() and name == file_name(path, int(part_number))


def _shorten_path_segment(segment: str) -> str:
    encoded = segment.encode()
    if len(encoded) <= MAX_FILENAME_BYTES and segment.strip("."):
        return segment
    digest = hashlib.sha256(encoded).hexdigest()[:16]
    prefix = encoded[: MAX_FILENAME_BYTES - len(digest) - 1].decode(errors="ignore")
    return f"{prefix}~{digest}"


def _render_csv(rows: Sequence[tuple], headings: Headings) -> tuple[str, Counter]:
    buffer, row_counts = io.StringIO(), Counter()
    writer = csv.writer(buffer)
    for (layout, section), section_rows in groupby(
        rows, attrgetter("layout", "section")
    ):
        if row_counts:
            writer.writerow([])
        writer.writerows([[section], headings[layout, section]])
        for row in section_rows:
            writer.writerow(row.cells)
            row_counts[section] += not row.is_footer
    return buffer.getvalue(), row_counts
