"""Relay and publish jobs over the landing table.

The landing table is streamed with its declared schema; sends go through a
publisher client factory (a :class:`~relayline.sinks.publisher.FilePublisherFactory`
writing into the job's work folder unless one is given), and each job returns
what the topic received or the receipts it recorded.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relayline.deploy import ship_package
from relayline.functions.timeutil import ntz_as_utc
from relayline.functions.topics import topic_path
from relayline.functions.utf8 import repair_utf8
from relayline.operators.routing import fixed_route, outbound, relay_routes, with_reason
from relayline.schemas import LANDING_SCHEMA
from relayline.sinks.publish import PublishEachRow, receipts_of, send_messages
from relayline.sinks.publisher import FilePublisherFactory, read_published
from relayline.sources.tables import read_table, stream_table
from relayline.streaming.relay import (
    RelayFolders,
    drain,
    read_receipts,
    receipt_table,
    start_relay,
    start_relay_to_table,
)
from relayline.workspace import new_work_dir

LANDING = "pulled_messages"


def _received(spark: SparkSession, topic_dir: str) -> DataFrame:
    return read_published(spark, topic_dir).select("topic", "data", F.md5("data").alias("payload_md5"))


def _landing_stream(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, tables, LANDING, LANDING_SCHEMA, maxFilesPerTrigger=max_files_per_trigger)


def relay_stream(
    spark: SparkSession,
    tables: str,
    *,
    root: str | None = None,
    trigger_seconds: float = 10.0,
    available_now: bool = False,
    mode: str = "sequential",
    max_in_flight: int = 100,
    max_files_per_trigger: int | None = 1000,
    factory=None,
) -> tuple[str, str]:
    """Run the relay on the landing table until everything landed is relayed.

    ``max_files_per_trigger`` bounds a micro-batch, and so what is sent again after a failure.

    Returns the work folder and the topic folder the messages went to.
    """
    root = (root or new_work_dir(spark, "relay")).rstrip("/")
    topic_dir = f"{root}/topic"
    factory = factory or FilePublisherFactory(topic_dir)
    query = start_relay(
        _landing_stream(spark, tables, max_files_per_trigger),
        relay_routes(read_table(spark, tables, "subscriptions")),
        factory,
        RelayFolders.under(root),
        trigger_seconds=trigger_seconds,
        available_now=available_now,
        mode=mode,
        max_in_flight=max_in_flight,
    )
    drain(query)
    return root, topic_dir


def relayed_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Flagship: relay the landing stream on a 10-second trigger; return what the topics received."""
    _, topic_dir = relay_stream(spark, tables, trigger_seconds=10.0)
    return _received(spark, topic_dir)


def relay_receipts_per_partition(spark: SparkSession, tables: str) -> DataFrame:
    """Relay with one client per task and in-order confirmed sends on a 20-second trigger; return receipts."""
    root, _ = relay_stream(spark, tables, trigger_seconds=20.0, mode="sequential")
    return receipt_table(read_receipts(spark, RelayFolders.under(root).receipts))


def relayed_overlapped(spark: SparkSession, tables: str) -> DataFrame:
    """Relay with up to 64 sends in flight per task; return what the topics received."""
    _, topic_dir = relay_stream(spark, tables, mode="overlapped", max_in_flight=64, available_now=True)
    return _received(spark, topic_dir)


def relay_into_table(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Relay the landing stream into a Parquet folder, exactly once per landed row."""
    root = (root or new_work_dir(spark, "relay-table")).rstrip("/")
    queries = start_relay_to_table(
        _landing_stream(spark, tables),
        relay_routes(read_table(spark, tables, "subscriptions")),
        f"{root}/output",
        f"{root}/quarantine",
        f"{root}/checkpoint",
        available_now=True,
    )
    for q in queries:
        drain(q)
    return spark.read.parquet(f"{root}/output").select("topic", "data", "payload_md5")


def backfill(spark: SparkSession, landed: DataFrame, routes: DataFrame, root: str) -> DataFrame:
    """Batch relay of a whole landing table into ``root/output``, with receipts.

    The output folder is overwritten as a whole. Each written row gets an
    output message id. The receipts table is derived from the committed output, so it
    holds exactly one receipt per row that was written, confirmed once the folder was.
    """
    routed = with_reason(landed, routes)
    out = outbound(routed, "publish_time", "ack_id").withColumn("output_message_id", F.expr("uuid()"))
    out.write.mode("overwrite").parquet(f"{root}/output")
    committed_at = datetime.now(timezone.utc)
    written = spark.read.parquet(f"{root}/output")
    receipts_of(written.withColumn("confirmed_at", F.lit(committed_at)), 0, "ack_id").write.mode("overwrite").parquet(f"{root}/receipts")
    return written


def relay_backfill(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Relay the whole landed history as a batch into an output folder and receipts table."""
    root = (root or new_work_dir(spark, "relay-backfill")).rstrip("/")
    written = backfill(
        spark, read_table(spark, tables, LANDING), relay_routes(read_table(spark, tables, "subscriptions")), root
    )
    return written.select("topic", "data", "payload_md5", "publish_time")


def _demo_out_messages(landed: DataFrame) -> DataFrame:
    return landed.where(F.col("data").isNotNull()).select(
        topic_path(F.lit("demo"), F.lit("out")).alias("topic"), repair_utf8("data").alias("data"), "ack_id"
    ).withColumn("payload_md5", F.md5("data"))


def publish_each_record(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Stream every landed payload to topic out of project demo with a ForeachWriter,
    confirming each send before the next; return what the topic received."""
    root = (root or new_work_dir(spark, "publish-record")).rstrip("/")
    ship_package(spark)
    messages = _demo_out_messages(_landing_stream(spark, tables))
    query = (
        messages.writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreach(PublishEachRow(FilePublisherFactory(f"{root}/topic")))
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return _received(spark, f"{root}/topic").select("data", "payload_md5")


def publish_partitions(spark: SparkSession, tables: str, mode: str = "sequential", root: str | None = None) -> DataFrame:
    """Send every landed payload to topic out of project demo from the executors.

    One client per task; ``sequential`` confirms each send before the next,
    ``overlapped`` keeps up to 64 in flight. Writing the receipts is the one
    action that sends. Returns what the topic received.
    """
    root = (root or new_work_dir(spark, f"publish-{mode}")).rstrip("/")
    sent = send_messages(
        _demo_out_messages(read_table(spark, tables, LANDING)),
        FilePublisherFactory(f"{root}/topic"),
        mode=mode,
        max_in_flight=64,
    )
    receipts_of(sent, 0, "ack_id").write.mode("overwrite").parquet(f"{root}/receipts")
    return _received(spark, f"{root}/topic")


def published_md5_per_partition(spark: SparkSession, tables: str) -> DataFrame:
    """MD5 of each message the topic received from in-order per-partition sends."""
    return publish_partitions(spark, tables, "sequential").select("payload_md5")


def published_overlapped(spark: SparkSession, tables: str) -> DataFrame:
    """What the topic received from overlapped sends: data and MD5."""
    return publish_partitions(spark, tables, "overlapped").select("data", "payload_md5")


def receipts_of_stream(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Stream every landed payload to topic out of project demo and record one receipt per send."""
    root = (root or new_work_dir(spark, "publish-receipts")).rstrip("/")
    factory = FilePublisherFactory(f"{root}/topic")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sent = send_messages(_demo_out_messages(batch), factory)
        receipts_of(sent, batch_id, "ack_id").drop("batch_id").write.mode("overwrite").parquet(
            f"{root}/receipts/batch_id={batch_id}"
        )

    query = (
        _landing_stream(spark, tables)
        .writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(each_batch)
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return receipt_table(read_receipts(spark, f"{root}/receipts"))


REPLAY_START = datetime(2026, 3, 4, 0, 0, tzinfo=timezone.utc)
REPLAY_END = datetime(2026, 3, 4, 6, 0, tzinfo=timezone.utc)


def replay_messages(landed: DataFrame, routes: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Messages published in [start, end) on relayed subscriptions, once each, from their
    earliest delivery; messages whose payload there is null are skipped."""
    in_range = landed.where((F.col("publish_time") >= F.lit(start)) & (F.col("publish_time") < F.lit(end)))
    first = (
        in_range.groupBy("subscription", "message_id")
        .agg(F.min_by(F.struct("data", "ack_id"), F.struct("received_at", "ack_id")).alias("_f"))
        .select("subscription", "message_id", F.col("_f.data").alias("data"), F.col("_f.ack_id").alias("ack_id"))
    )
    routed = first.join(routes.where(F.col("relay_topic").isNotNull()), "subscription")
    return routed.where(F.col("data").isNotNull()).select(
        F.col("relay_path").alias("topic"), repair_utf8("data").alias("data"), "ack_id"
    ).withColumn("payload_md5", F.md5("data"))


def replay_range(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Relay again, once each, the messages published 2026-03-04 00:00-06:00 UTC.

    Uses its own work folder, so a live relay's checkpoint is never touched;
    receipts of the replayed sends are written beside the topic folder.
    """
    root = (root or new_work_dir(spark, "replay")).rstrip("/")
    messages = replay_messages(
        read_table(spark, tables, LANDING), relay_routes(read_table(spark, tables, "subscriptions")), REPLAY_START, REPLAY_END
    )
    sent = send_messages(messages, FilePublisherFactory(f"{root}/topic"))
    receipts_of(sent, 0, "ack_id").write.mode("overwrite").parquet(f"{root}/receipts")
    return _received(spark, f"{root}/topic")


def relay_in_order(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Relay every message of the subscriptions with ordering enabled once, each ordering key in publish order.

    However late or often a message landed, its earliest delivery is sent. All messages of a key pass through
    one client that confirms each before the next, as order asks for; rows stream through it, so a busy
    key takes time, but no memory. Messages without a key are spread over all clients. Null payloads go
    to ``root/quarantine``. Returns the sends, with their place in the order of their key.
    """
    root = (root or new_work_dir(spark, "ordered-relay")).rstrip("/")
    subscriptions = read_table(spark, tables, "subscriptions").where("ordering_enabled and relay_topic is not null")
    first = F.min_by(F.struct("publish_time", "ordering_key", "data"), F.struct("received_at", "ack_id"))
    landed = read_table(spark, tables, LANDING).join(subscriptions.select("subscription"), "subscription", "left_semi")
    landed.groupBy("subscription", "message_id").agg(first.alias("first")).select(
        "subscription", "message_id", "first.*"
    ).write.mode("overwrite").parquet(f"{root}/messages")
    messages = spark.read.parquet(f"{root}/messages")
    messages.where("data is null").write.mode("overwrite").parquet(f"{root}/quarantine")

    unordered = F.col("ordering_key") == ""
    lane = Window.partitionBy("subscription", "ordering_key", "lane").orderBy("publish_time", "message_id")
    lined_up = (
        messages.where("data is not null")
        .join(relay_routes(subscriptions).select("subscription", F.col("relay_path").alias("topic")), "subscription")
        .withColumn("lane", F.when(unordered, F.col("message_id")))
        .withColumn("position", F.row_number().over(lane).cast("bigint"))
    )
    # The window leaves each key in one partition and in order, which is how a task sends it.
    sent = send_messages(
        lined_up.select(
            "topic", repair_utf8("data").alias("data"), "subscription", "message_id", "ordering_key",
            F.when(~unordered, F.col("position")).alias("position"),
        ).withColumn("payload_md5", F.md5("data")),
        FilePublisherFactory(f"{root}/topic"),
        along=["ordering_key"],
    )
    extra = ["subscription", "message_id", "ordering_key", "position"]
    receipts_of(sent, 0, *extra, F.col("topic").alias("path")).write.mode("overwrite").parquet(f"{root}/receipts")
    return spark.read.parquet(f"{root}/receipts").select(
        "subscription", "message_id", F.col("path").alias("topic"), "ordering_key", "position", "payload_md5"
    )


FEED_SUBSCRIPTION = "projects/demo/subscriptions/event-feed"


def events_as_messages(events: DataFrame, subscription: str = FEED_SUBSCRIPTION) -> DataFrame:
    """One inbound message per event, in the landing schema.

    message_id is the event id as text, publish_time the event time taken as
    UTC, attributes hold the event type, and the payload is the UTF-8 of id,
    type and props joined by '|' (null parts skipped).
    """
    as_utc = ntz_as_utc(F.col("ts").cast("timestamp_ntz"))
    return events.select(
        F.col("event_id").cast("string").alias("message_id"),
        F.lit(None).cast("string").alias("ack_id"),
        F.lit(subscription).alias("subscription"),
        as_utc.alias("publish_time"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("int").alias("delivery_attempt"),
        F.lit("").alias("ordering_key"),
        F.create_map(F.lit("event_type"), F.col("event_type")).alias("attributes"),
        F.encode(F.concat_ws("|", F.col("event_id").cast("string"), "event_type", "props"), "UTF-8").alias("data"),
    )


def relay_event_feed(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Land the events table as inbound messages, relay them to topic out of project demo
    with a drained, checkpointed run, and return what the topic received as hex."""
    root = (root or new_work_dir(spark, "event-feed")).rstrip("/")
    landing = f"{root}/landing"
    events_as_messages(read_table(spark, tables, "events")).write.mode("overwrite").parquet(landing)
    stream = spark.readStream.schema(LANDING_SCHEMA).parquet(landing)
    query = start_relay(
        stream,
        fixed_route(spark, FEED_SUBSCRIPTION, "demo", "out"),
        FilePublisherFactory(f"{root}/topic"),
        RelayFolders.under(root),
        available_now=True,
    )
    drain(query)
    return read_published(spark, f"{root}/topic").select("topic", F.hex("data").alias("data_hex"))
