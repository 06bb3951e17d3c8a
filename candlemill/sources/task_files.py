"""Single-file I/O for Python tasks, which cannot access the JVM's Hadoop file systems."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs

from candlemill.storage.files import Folder


def is_mounted(uri: str) -> bool:
    return uri.startswith(("file:", "/"))


def prepare_task_output_uri(folder: Folder) -> str:
    """Create the output directory for tasks and return its URI.

    Tasks never create directories, so if a local path is not a mount shared by the executors, writes fail
    instead of leaving files on executor-local disks.
    """
    folder.create()
    return folder.uri()


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute local path or a Hadoop-style URI to a PyArrow file system and path."""
    if is_mounted(uri):
        return fs.LocalFileSystem(), re.sub(r"^(file:)?/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


@contextmanager
def writing_whole(
    filesystem: fs.FileSystem, folder: str, name: str
) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file, then rename it, so streams and retried tasks never see a partial file."""
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")


def write_atomic(
    filesystem: fs.FileSystem, folder: str, name: str, content: bytes
) -> None:
    with writing_whole(filesystem, folder, name) as stream:
        stream.write(content)
