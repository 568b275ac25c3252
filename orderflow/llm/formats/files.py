"""Opening files from within tasks, on any file system that Arrow can reach."""

import gzip
import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa

from orderflow.tasks import resolve_arrow_path


def open_file(address: str) -> pa.NativeFile:
    """Open a file for reading at any position."""
    system, path = resolve_arrow_path(address)
    return system.open_input_file(path)


@contextmanager
def open_unzipped(address: str) -> Iterator[BinaryIO]:
    """Open a file as a stream of its bytes or, if it consists of gzip members, of their contents."""
    with open_file(address) as file:
        is_zipped = file.read_at(2, 0) == b"\x1f\x8b"
        file.seek(0)
        stream = io.BufferedReader(file, 1 << 20)
        yield gzip.GzipFile(fileobj=stream) if is_zipped else stream


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a file that gets its name only once it is whole, so that a lost task leaves no half of one."""
    system, path = resolve_arrow_path(address)
    folder = posixpath.dirname(path)
    system.create_dir(folder)
    draft = f"{folder}/.{uuid.uuid4().hex}.draft"
    stream = system.open_output_stream(draft, compression=None, buffer_size=1 << 20)
    try:
        with stream:
            yield stream
    except BaseException:
        system.delete_file(draft)
        raise
    system.move(draft, path)
