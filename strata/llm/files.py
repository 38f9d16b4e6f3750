"""Binary files written and read by tasks, in any store that pyarrow knows.

A task names each file anew and reports it only when it is complete, so a
retried or duplicate task leaves at most a file that no result mentions.
"""

from __future__ import annotations

import uuid

from strata.sources.files import store_of


def create_file(folder: str, suffix: str) -> tuple[str, object]:
    """Open a new, uniquely named file in ``folder``; returns its URI and stream."""
    store, path = store_of(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", store.open_output_stream(f"{path.rstrip('/')}/{name}")


def open_stream(uri: str):
    """Sequential reader of a stored file."""
    store, path = store_of(uri)
    return store.open_input_stream(path)


def open_random(uri: str):
    """Seekable reader of a stored file."""
    store, path = store_of(uri)
    return store.open_input_file(path)
