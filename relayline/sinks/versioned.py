"""A table folder that is replaced or extended atomically.

Each write goes to a new folder under the table root. The folders that make up
a version are listed in a numbered file, ``_version-<number>.json``, which is
created once the write has committed and never changed. Readers take the highest
number and therefore see either the old or the new version, never a mix, and a
failed write leaves the previous version in place. Of two writers that finish
together only one can create a number; the other adds its change to that version.

:meth:`VersionedTable.append` adds a folder to the current ones, which is how
keyed stores take a merge in time proportional to the batch.
:meth:`VersionedTable.commit` replaces the whole table or, for a compaction, the
folders that were read. Superseded folders are kept for readers that still use
them; removing them is left to the table's owner.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from relayline import fsutil


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _current(self) -> tuple[int, list[str]]:
        versions = fsutil.names(self.spark, self.root, "_version-*.json")
        if not versions:
            return 0, []
        current = json.loads(fsutil.read_text(self.spark, f"{self.root}/{versions[-1]}"))
        return current["version"], current["folders"]

    def version(self) -> int:
        """Number of committed versions (0 for a new table)."""
        return self._current()[0]

    def current_paths(self) -> list[str]:
        return [f"{self.root}/{folder}" for folder in self._current()[1]]

    def current_path(self) -> Optional[str]:
        """The folder of a version made by :meth:`commit` (the newest folder otherwise)."""
        paths = self.current_paths()
        return paths[-1] if paths else None

    def read(self, schema: Optional[StructType] = None, paths: Optional[list[str]] = None) -> Optional[DataFrame]:
        """All folders of the current version, or of ``paths``; None when nothing was committed yet."""
        paths = self.current_paths() if paths is None else paths
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def _write(self, df: DataFrame, partition_by=None, max_records_per_file=0) -> str:
        folder = f"data-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
        writer.parquet(f"{self.root}/{folder}")
        return folder

    def _publish(self, change: Callable[[list[str]], list[str]]) -> None:
        """Make ``change`` of the current folders the next version, again if another writer was first."""
        while True:
            number, folders = self._current()
            text = json.dumps({"version": number + 1, "folders": change(folders)})
            if fsutil.create_text(self.spark, f"{self.root}/_version-{number + 1:012d}.json", text):
                return

    def commit(
        self,
        df: DataFrame,
        *,
        replaces: Optional[list[str]] = None,
        partition_by: Optional[list[str]] = None,
        max_records_per_file: int = 0,
    ) -> str:
        """Write ``df`` in place of the whole table and return its folder.

        With ``replaces``, the paths that ``df`` was made from, folders that others appended
        since then stay. Fails if another writer has replaced one of these paths.
        """
        folder = self._write(df, partition_by, max_records_per_file)
        old = None if replaces is None else {path.rsplit("/", 1)[1] for path in replaces}

        def change(folders: list[str]) -> list[str]:
            if old is None:
                return [folder]
            if not old <= set(folders):
                raise RuntimeError(f"Another writer has replaced data of {self.root} that this commit was made from")
            return [folder] + [f for f in folders if f not in old]

        self._publish(change)
        return f"{self.root}/{folder}"

    def append(self, df: DataFrame) -> str:
        """Add ``df`` as one more folder of the current version; returns its folder."""
        folder = self._write(df)
        self.add(folder)
        return f"{self.root}/{folder}"

    def add(self, folder: str) -> None:
        """Add a folder below the root that has been written already."""
        self._publish(lambda folders: folders + [folder])
