"""The landing folder as a table and as an unbounded stream of inbound messages.

A Structured Streaming source must be replayable, so deliveries are first landed
as Parquet (see :mod:`relayline.sources.subscription`) and the relay reads that
folder. The stream always carries the declared landing schema; nothing is
inferred. New files are picked up as they are committed, and a rate limit per
trigger bounds how much one micro-batch takes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relayline.schemas import LANDING_SCHEMA


def landing_stream(
    spark: SparkSession,
    folder: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of a landing folder with the landing schema.

    ``file_glob`` restricts which files of the folder belong to the landing
    table; ``max_files_per_trigger`` / ``max_bytes_per_trigger`` rate-limit
    each micro-batch.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.parquet(folder)


def read_landing(spark: SparkSession, folder: str, *, file_glob: str | None = None) -> DataFrame:
    """The same landing folder read once as a table, for backfills and audits."""
    reader = spark.read.schema(LANDING_SCHEMA).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)
