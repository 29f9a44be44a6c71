"""JSON lines that tasks write into a folder, also where the folder is in an object store.

A folder that machines mount as a path takes lines one by one: a client appends to a file of its own
and flushes it. Other stores show only whole files, so there each call writes a new one. Either way
the lines of a call are stored when it returns.
"""

from __future__ import annotations

import json
import os
import uuid

from relayline.workspace import local_path


def _store(folder: str):
    from pyarrow.fs import FileSystem

    try:
        return FileSystem.from_uri(folder)
    except Exception as error:
        raise ValueError(f"Tasks can't write to {folder}: {error}") from error


def grows_in_place(folder: str) -> bool:
    """Whether files in the folder can be appended to."""
    return "://" not in folder or folder.startswith("file:")


def check_folder(folder: str) -> None:
    """Fail now rather than in the tasks if they couldn't write to the folder."""
    if not grows_in_place(folder):
        _store(folder)


class LineWriter:
    def __init__(self, folder: str, name: str):
        self.grows = grows_in_place(folder)
        self._store, self._folder = (None, local_path(folder)) if self.grows else _store(folder)
        self._name = f"{name}-{uuid.uuid4().hex}"
        self._file = None
        self._calls = 0

    def append(self, records: list[dict]) -> None:
        text = "".join(json.dumps(record) + "\n" for record in records)
        if self.grows:
            if self._file is None:
                os.makedirs(self._folder, exist_ok=True)
                self._file = open(os.path.join(self._folder, f"{self._name}.jsonl"), "a", encoding="utf-8")
            self._file.write(text)
            self._file.flush()
        elif text:
            self._calls += 1
            with self._store.open_output_stream(f"{self._folder}/{self._name}-{self._calls}.jsonl") as out:
                out.write(text.encode())

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
            self._file = None
