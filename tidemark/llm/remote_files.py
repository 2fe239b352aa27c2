"""Binary files that tasks write to and read from any store that Arrow can reach."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; a plain path is local."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


@contextmanager
def written(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears under its name only when it is whole.

    A task that is lost leaves nothing under the name, and one that runs again puts the
    same content there.
    """
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    attempt = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(attempt, compression=None) as out:
        yield out
    system.move(attempt, path)
