"""Binary files on shared storage, read and written from inside tasks."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem


def open_file(uri: str) -> pa.NativeFile:
    """A file for reading at any offset."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """A file that gets its name only once it is complete, so that a task can safely run again."""
    file_system, path = _resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    draft = f"{folder}/.draft-{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(draft, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop and Arrow have different names for the same object store.
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
