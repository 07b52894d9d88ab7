"""Files that tasks write and read themselves, in any store that PyArrow can reach."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    path = re.sub(r"^file:(//)?", "", location)
    if "://" not in path:
        return fs.LocalFileSystem(), posixpath.abspath(path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))


def open_file(location: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file that gets its name only once it is complete.

    A task that is lost leaves a hidden draft at worst, and its retry writes the file anew.
    """
    file_system, path = _resolve_filesystem(location)
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    draft = f"{folder}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(draft, path)
