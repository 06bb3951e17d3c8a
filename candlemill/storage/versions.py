"""Atomic commits: each write goes to a new numbered directory that is visible only once it has a commit marker.

Nothing is renamed, overwritten or deleted, so this is as safe on an object store as on HDFS, and readers
see a consistent snapshot during writes. Only one writer per directory is supported at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from candlemill.storage.files import Folder

_COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME_PATTERN = re.compile(r"(\d{8})-([a-z]+)")


class Version(NamedTuple):
    number: int
    kind: str
    folder: Folder


def list_all_versions(parent: Folder) -> list[Version]:
    """List all versions, including uncommitted ones, oldest first."""
    matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, parent.names()))
    return [Version(int(match[1]), match[2], parent / match[0]) for match in matches]


def iter_committed_versions(parent: Folder) -> Iterator[Version]:
    """Iterate over the committed versions, newest first."""
    return (
        version
        for version in reversed(list_all_versions(parent))
        if (version.folder / _COMMIT_MARKER).exists()
    )


@contextmanager
def commit(parent: Folder, kind: str) -> Iterator[Folder]:
    """Yield the next version's directory, and commit it unless the block raises."""
    next_version = (
        max((version.number for version in list_all_versions(parent)), default=0) + 1
    )
    folder = parent / f"{next_version:08d}-{kind}"
    yield folder
    folder.write_text(_COMMIT_MARKER)
