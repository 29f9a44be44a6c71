"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from relayline.workspace import new_work_dir


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The frame, written once and read back, so later steps neither repeat its work nor depend on
    the executors that did it."""
    folder = new_work_dir(frame.sparkSession, label)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
