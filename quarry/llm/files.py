"""Binary files written and read by tasks, on any store that pyarrow can reach.

Every attempt of a task writes under a name of its own and reports it in the
task's result, so only files of attempts that Spark accepted are ever listed;
what a lost executor leaves behind is never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_new(folder: str, suffix: str) -> tuple[str, object]:
    """Open a fresh file in ``folder``; returns its path and the stream."""
    store, path = fs.FileSystem.from_uri(_uri(folder))
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)


def open_at(path: str):
    """Open a file for reading at any position."""
    store, path = fs.FileSystem.from_uri(_uri(path))
    return store.open_input_file(path)


def _uri(path: str) -> str:
    """Hadoop writes local paths as file:/a; a URI has two more slashes."""
    if path.startswith("file:/") and not path.startswith("file://"):
        return "file://" + path[5:]
    return path if "://" in path else "file://" + path
