"""Gap-based sessions that stay balanced when one key is hot.

Messages less than ``gap`` apart belong to one session. Any two messages in
the same gap-wide time bucket are less than ``gap`` apart, so each bucket is
entirely inside one session: sessions are built in two levels,

1. a plain aggregation per (key, bucket) of first time, last time and count,
   which Spark combines map-side, so a hot key costs no more than any other;
2. a merge of the buckets' intervals ``[first, last + gap)`` per key, where
   overlapping intervals join one session. A key has at most one bucket per
   ``gap`` of its time span, so this window never holds many rows.

The bucket aggregates are associative, which also makes them the state of the
streaming version (see :mod:`relayline.streaming.monitors`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bucket_column(time: str, gap_us: int):
    return F.floor(F.unix_micros(time) / F.lit(gap_us)).cast("bigint")


def session_buckets(messages: DataFrame, keys: list[str], time: str, gap_us: int) -> DataFrame:
    """Per key and gap-wide bucket: first and last time and the number of messages."""
    return messages.groupBy(*keys, bucket_column(time, gap_us).alias("bucket")).agg(
        F.min(time).alias("first_at"), F.max(time).alias("last_at"), F.count(F.lit(1)).alias("messages")
    )


def merge_buckets(buckets: DataFrame, keys: list[str], gap_us: int) -> DataFrame:
    """Sessions from bucket aggregates: session_start, session_end (last + gap), messages."""
    start = F.unix_micros("first_at")
    reach = F.unix_micros("last_at") + F.lit(gap_us)
    ordered = Window.partitionBy(*keys).orderBy("first_at", "bucket")
    spans = buckets.select(*keys, "bucket", "first_at", "messages", start.alias("_s"), reach.alias("_r"))
    marked = spans.withColumn(
        "_reach_before", F.max("_r").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    ).withColumn("_new", F.when(F.col("_reach_before").isNull() | (F.col("_s") >= F.col("_reach_before")), 1).otherwise(0))
    numbered = marked.withColumn("_session", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_session").agg(
        F.timestamp_micros(F.min("_s")).alias("session_start"),
        F.timestamp_micros(F.max("_r")).alias("session_end"),
        F.sum("messages").cast("bigint").alias("messages"),
    ).drop("_session")


def sessions(messages: DataFrame, keys: list[str], time: str, gap_us: int) -> DataFrame:
    """Gap-based sessions of ``messages`` per ``keys``."""
    return merge_buckets(session_buckets(messages, keys, time, gap_us), keys, gap_us)
