"""Read and write individual files from Spark tasks using PyArrow file systems."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_BUFFER_BYTES = 1 << 18


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI, which must include a scheme, to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    arrow_scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return fs.FileSystem.from_uri(f"{arrow_scheme}:{quote(path, safe='/:@')}")


@contextmanager
def replacing(file_system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open an output stream that atomically replaces the file at `path` on success.

    Data is written to a unique hidden temporary file, so killed or concurrent task attempts never
    leave a partial file at `path`.
    """
    temp_path = posixpath.join(
        posixpath.dirname(path), f".{uuid.uuid4().hex}.unfinished"
    )
    stream = file_system.open_output_stream(temp_path, None, _BUFFER_BYTES)
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)
