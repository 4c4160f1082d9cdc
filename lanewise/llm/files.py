"""Binary files in the cluster's shared storage, written and read by tasks."""

from __future__ import annotations

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def create(path: str) -> pa.NativeFile:
    """A new file at a path or URI, with its folder."""
    system, inner = FileSystem.from_uri(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inner, compression=None)


def stream(path: str) -> pa.NativeFile:
    """An existing file, to be read from its start to its end."""
    system, inner = FileSystem.from_uri(path)
    return system.open_input_stream(inner, compression=None)


def mapped(path: str) -> pa.NativeFile:
    """An existing file for access at any place: mapped into memory where the storage allows it."""
    system, inner = FileSystem.from_uri(path)
    return pa.memory_map(inner) if isinstance(system, LocalFileSystem) else system.open_input_file(inner)
