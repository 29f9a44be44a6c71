"""Monitoring jobs over the landing stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relayline.schemas import LANDING_SCHEMA
from relayline.sources.tables import stream_table
from relayline.operators.sessions import merge_buckets
from relayline.streaming import monitors as M
from relayline.streaming.relay import drain
from relayline.workspace import new_work_dir

LANDING = "pulled_messages"


def _stream(spark, tables, max_files_per_trigger=None):
    return stream_table(spark, tables, LANDING, LANDING_SCHEMA, maxFilesPerTrigger=max_files_per_trigger)


def scanned_landing(spark: SparkSession, tables: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Stream the landing table with its declared schema until drained; return every row read."""
    root = new_work_dir(spark, "stream-scan")
    drain(M.start_scan(_stream(spark, tables, max_files_per_trigger), f"{root}/out", f"{root}/checkpoint"))
    return spark.read.schema(LANDING_SCHEMA).parquet(f"{root}/out")


def dispatched_batches(spark: SparkSession, tables: str, trigger_seconds: float = 10.0) -> DataFrame:
    """Hand each trigger interval's rows to one recording action; return ack_id and batch_id."""
    root = new_work_dir(spark, "dispatch")
    action = M.record_batch_rows(f"{root}/out", "ack_id")
    drain(M.start_dispatch(_stream(spark, tables), action, f"{root}/checkpoint", trigger_seconds))
    schema = T.StructType([T.StructField("ack_id", T.StringType()), T.StructField("batch_id", T.LongType())])
    return M.read_batch_folders(spark, f"{root}/out", schema)


def batch_statistics(spark: SparkSession, tables: str, trigger_seconds: float | None = None) -> DataFrame:
    """Row count and emptiness of each micro-batch, written to a statistics table per batch."""
    root = new_work_dir(spark, "batch-stats")
    action = M.record_batch_stats(f"{root}/stats")
    drain(M.start_dispatch(_stream(spark, tables), action, f"{root}/checkpoint", trigger_seconds))
    return M.read_batch_folders(spark, f"{root}/stats", M.BATCH_STATS_SCHEMA).select(
        "batch_id", "n", "is_empty", "n_empty_payloads"
    )


def deduplicated_stream(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing stream without redeliveries: one row per (subscription, message_id)."""
    root = new_work_dir(spark, "stream-dedup")
    stream = _stream(spark, tables, max_files_per_trigger)
    drain(M.start_first_deliveries(stream, f"{root}/out", f"{root}/checkpoint", keys=["subscription", "message_id"]))
    return M.read_batch_folders(spark, f"{root}/out", LANDING_SCHEMA).select(*LANDING_SCHEMA.names)


def windowed_counts(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages and deliveries per subscription and one-minute publish window, from the stream."""
    root = new_work_dir(spark, "window-counts")
    stream = _stream(spark, tables, max_files_per_trigger)
    drain(M.start_window_counts(stream, f"{root}/updates", f"{root}/counts", f"{root}/checkpoint"))
    return M.window_counts(M.read_batch_folders(spark, f"{root}/counts", M.WINDOW_COUNT_SCHEMA))


SESSION_GAP_US = 30 * 60 * 1_000_000


def ordering_key_sessions(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Activity sessions per ordering key: bursts separated by 30 minutes of publish-time silence.

    The stream keeps each keyed message once and aggregates it per key and 30 minute bucket;
    the sessions are stitched from the buckets.
    """
    root = new_work_dir(spark, "key-sessions")
    keys = ["subscription", "ordering_key"]
    keyed = (
        _stream(spark, tables, max_files_per_trigger)
        .where(F.col("ordering_key") != "")
        .select("subscription", "ordering_key", "message_id", "publish_time")
    )
    drain(
        M.start_session_buckets(
            keyed, f"{root}/messages", f"{root}/buckets", f"{root}/checkpoint", keys=keys, gap_us=SESSION_GAP_US
        )
    )
    schema = T.StructType(
        [
            T.StructField("subscription", T.StringType()),
            T.StructField("ordering_key", T.StringType()),
            T.StructField("bucket", T.LongType()),
            T.StructField("first_at", T.TimestampType()),
            T.StructField("last_at", T.TimestampType()),
            T.StructField("messages", T.LongType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )
    buckets = M.combined_buckets(M.read_batch_folders(spark, f"{root}/buckets", schema), keys)
    return merge_buckets(buckets, keys, SESSION_GAP_US)
