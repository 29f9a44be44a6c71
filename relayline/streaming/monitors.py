"""Stream monitors over the landing stream: scans, per-batch actions and statistics,
windowed message counts, first deliveries and ordering-key sessions.

Outputs that a batch writes go to ``<folder>/batch_id=<n>`` with overwrite, so
a batch that reruns after a crash replaces what it wrote; checkpoints keep the
batch ids across restarts.

Monitors that compare a batch with earlier ones keep what they have seen in such
a folder, partitioned by UTC publish date, and read back only the dates that the
batch touches. A row may therefore land however late without being dropped, and
no state grows in executor memory. All deliveries of a message have its publish time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from relayline.functions.timeutil import utc_date
from relayline.operators.sessions import session_buckets


def _trigger(writer, trigger_seconds: float | None):
    if trigger_seconds:
        return writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.trigger(availableNow=True)


def start_scan(stream: DataFrame, output: str, checkpoint: str, trigger_seconds: float | None = None) -> StreamingQuery:
    """Copy the stream's rows, unchanged, into a Parquet folder (exactly once via the checkpoint)."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, trigger_seconds).start(output)


def start_dispatch(
    stream: DataFrame, action, checkpoint: str, trigger_seconds: float | None = 10.0
) -> StreamingQuery:
    """Run ``action(batch_df, batch_id)`` on whatever arrived in each trigger interval."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(action)
    return _trigger(writer, trigger_seconds).start()


def record_batch_rows(output: str, *columns: str):
    """A per-batch action writing the batch's ``columns`` to ``output/batch_id=<n>``."""

    def action(batch: DataFrame, batch_id: int) -> None:
        batch.select(*columns).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return action


def record_batch_stats(output: str):
    """A per-batch action writing the batch's row count and empty-payload count."""

    def action(batch: DataFrame, batch_id: int) -> None:
        (
            batch.agg(
                F.count(F.lit(1)).alias("n"),
                F.count_if(F.octet_length("data") == 0).alias("n_empty_payloads"),
            )
            .select(
                F.lit(batch_id).cast("bigint").alias("batch_id"),
                "n",
                (F.col("n") == 0).alias("is_empty"),
                "n_empty_payloads",
            )
            .write.mode("overwrite")
            .parquet(f"{output}/batch_id={batch_id}")
        )

    return action


BATCH_STATS_SCHEMA = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("is_empty", T.BooleanType()),
        T.StructField("n_empty_payloads", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_batch_folders(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a folder of ``batch_id=<n>`` outputs with ``batch_id`` from the folder names."""
    return spark.read.schema(schema).option("basePath", folder).parquet(folder)


def _publish_date(time: str):
    return F.coalesce(utc_date(time).cast("string"), F.lit("unknown")).alias("publish_date")


def _write_dated(rows: DataFrame, folder: str, batch_id: int) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("publish_date")
    writer.parquet(f"{folder}/batch_id={batch_id}")


def _on_dates_of(rows: DataFrame):
    """Condition that a row has one of the publish dates of ``rows``; prunes the folders to read."""
    return F.col("publish_date").isin([r.publish_date for r in rows.select("publish_date").distinct().collect()])


def start_first_deliveries(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    *,
    keys: list[str],
    then=None,
    trigger_seconds: float | None = None,
) -> StreamingQuery:
    """Keep one row for each distinct ``keys`` of the stream, in ``output``.

    A batch keeps the rows whose keys no earlier batch has. Null keys are equal to each other.
    ``then(kept, batch_id)`` is run on what each batch has kept. ``stream`` needs ``publish_time``.
    """
    dated = T.StructField("publish_date", T.StringType())
    schema = T.StructType([*stream.schema.fields, dated, T.StructField("batch_id", T.LongType())])

    def action(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("*", _publish_date("publish_time")).dropDuplicates(keys)
        if batch_id:
            earlier = read_batch_folders(batch.sparkSession, output, schema).where(F.col("batch_id") < batch_id)
            on_dates = _on_dates_of(batch.select(_publish_date("publish_time")))
            seen = earlier.where(on_dates).select(*[F.col(k).alias(f"_seen_{k}") for k in keys])
            rows = rows.join(seen, [F.col(k).eqNullSafe(F.col(f"_seen_{k}")) for k in keys], "left_anti")
        _write_dated(rows, output, batch_id)
        if then:
            kept = read_batch_folders(batch.sparkSession, output, schema).where(F.col("batch_id") == batch_id)
            then(kept.select(*stream.columns), batch_id)

    return start_dispatch(stream, action, checkpoint, trigger_seconds)


WINDOW_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("subscription", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("ack_id", T.StringType()),
        T.StructField("publish_date", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
WINDOW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("subscription", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("messages", T.LongType()),
        T.StructField("deliveries", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def start_window_counts(
    stream: DataFrame, updates: str, counts: str, checkpoint: str, *, trigger_seconds: float | None = None
) -> StreamingQuery:
    """Count messages and deliveries per (subscription, one-minute publish window) as rows land.

    Each batch writes the keys of its deliveries to ``updates``, then recounts the windows that
    it touches and writes them to ``counts``, keyed by window; :func:`window_counts` keeps the
    latest count of each window.
    """

    def action(batch: DataFrame, batch_id: int) -> None:
        deliveries = batch.select(
            "subscription", F.window("publish_time", "1 minute").start.alias("window_start"), "message_id", "ack_id"
        ).distinct()
        _write_dated(deliveries.select("*", _publish_date("window_start")), updates, batch_id)
        landed = read_batch_folders(batch.sparkSession, updates, WINDOW_UPDATE_SCHEMA).where(F.col("batch_id") <= batch_id)
        added = landed.where(F.col("batch_id") == batch_id)
        touched = added.select("subscription", "window_start").distinct()
        per_message = (
            landed.where(_on_dates_of(added))
            .join(touched, ["subscription", "window_start"], "left_semi")
            .groupBy("subscription", "window_start", "message_id")
            .agg(F.count_distinct("ack_id").alias("deliveries"))
        )
        (
            per_message.groupBy("subscription", "window_start")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("deliveries").alias("deliveries"))
            .write.mode("overwrite")
            .parquet(f"{counts}/batch_id={batch_id}")
        )

    return start_dispatch(stream, action, checkpoint, trigger_seconds)


def window_counts(counts: DataFrame) -> DataFrame:
    """The latest count of each (subscription, window_start) in the counts table."""
    return counts.groupBy("subscription", "window_start").agg(
        F.max_by(F.struct("messages", "deliveries"), "batch_id").alias("_c")
    ).select("subscription", "window_start", "_c.messages", "_c.deliveries")


def start_session_buckets(
    stream: DataFrame,
    messages: str,
    buckets: str,
    checkpoint: str,
    *,
    keys: list[str],
    gap_us: int,
    trigger_seconds: float | None = None,
) -> StreamingQuery:
    """Stream the per-(key, gap bucket) aggregates that sessions are built from.

    Each message counts in the batch that first has it, so a batch writes the aggregates of
    its own new messages alone, and :func:`combined_buckets` adds them up.
    """

    def action(kept: DataFrame, batch_id: int) -> None:
        session_buckets(kept, keys, "publish_time", gap_us).write.mode("overwrite").parquet(f"{buckets}/batch_id={batch_id}")

    return start_first_deliveries(
        stream, messages, checkpoint, keys=["subscription", "message_id"], then=action, trigger_seconds=trigger_seconds
    )


def combined_buckets(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Each (key, bucket) over all batches."""
    return parts.groupBy(*keys, "bucket").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("messages").alias("messages")
    )
