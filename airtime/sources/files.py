"""Small-file and directory utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Name prefixes of the marker files, checksums and staging directories stored alongside table data.
_METADATA_PREFIXES = ("_", "._", ".part-", ".spark-staging-")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def ensure_dir(spark: SparkSession, directory: str) -> None:
    """Create `directory` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)


def size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under `directory`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def move_missing_entries(spark: SparkSession, source: str, destination: str) -> None:
    """Move entries from the `source` directory to `destination`, skipping those already there."""
    ensure_dir(spark, destination)
    for name in sorted({*list_dir(spark, source)} - {*list_dir(spark, destination)})[
        ::-1
    ]:
        fs, source_path = _resolve_hadoop_path(spark, f"{source}/{name}")
        if not fs.rename(
            source_path, _resolve_hadoop_path(spark, f"{destination}/{name}")[1]
        ):
            raise OSError(f"{source}/{name} could not be moved to {destination}")


@contextmanager
def staging_folder(
    spark: SparkSession, beside: str, fill: Callable[[str], None]
) -> Iterator[str]:
    """Yield a staging path populated by `fill`, in a new hidden directory next to `beside`.

    The directory is deleted if `fill` fails or the `with` block succeeds. It is kept if the block
    fails, because it may then contain the only complete copy of the data.
    """
    parent, _, name = qualify_path(spark, beside).rpartition("/")
    staging_dir = f"{parent}/.{name}.staging-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
    try:
        fill(f"{staging_dir}/{name}")
    except BaseException:
        fs.delete(hadoop_path, True)
        raise
    yield f"{staging_dir}/{name}"
    fs.delete(hadoop_path, True)


def is_spark_output(name: str, extension: str) -> bool:
    """Return whether `name` matches Spark's naming for partition directories or data files."""
    return "=" in name or (name.startswith("part-") and name.endswith(extension))


def validate_overwrite_target(
    spark: SparkSession, directory: str, extension: str
) -> None:
    """Raise if `directory` contains anything but Spark output, to guard against mistyped paths."""
    for name in list_dir(spark, directory):
        if not is_spark_output(name, extension) and not name.startswith(
            _METADATA_PREFIXES
        ):
            raise ValueError(
                f"{directory} holds {name!r}, so it is not the folder of a single table"
            )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` with the scheme and authority of the file system Spark would use for it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories if needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
