"""Binary files that Spark tasks write to and read from a shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def open_file(path: str) -> pa.NativeFile:
    """A stream over a file of any file system that Arrow knows, by its URI or absolute path."""
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_stream(name, compression=None)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears under its name only when it is whole.

    A task that runs again, after a lost executor or beside a slow attempt,
    replaces the file by an equal one.
    """
    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    draft = f"{name}.{uuid.uuid4().hex}.draft"
    with system.open_output_stream(draft, compression=None) as out:
        yield out
    system.move(draft, name)
