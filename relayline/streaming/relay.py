"""The relay: landed deliveries -> repaired UTF-8 payloads -> output topics, with receipts.

The landing folder is read as a stream with the landing schema. Every
micro-batch is handed to :func:`relay_batch`, which

1. routes each row to ``projects/<project>/topics/<relay_topic>`` of its
   subscription and writes rows that cannot be sent (null payload, unknown or
   unrelayed subscription) to the quarantine table with their reason;
2. sends the others from the executors through one publisher client per task
   (in order with a confirmation per message, or overlapped with a bounded
   number in flight) and writes one receipt per confirmed send.

Both tables are written to the folder ``batch_id=<n>`` with overwrite, so a
batch that runs again after a crash replaces its receipts instead of adding to
them. The checkpoint makes a restart resume at the first uncommitted batch.
Sends are at-least-once: the batch that was running at a crash is sent again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Callable, Optional

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from relayline import fsutil
from relayline.operators.routing import outbound, with_reason
from relayline.schemas import LANDING_COLUMNS, LANDING_SCHEMA, RECEIPT_COLUMNS, RECEIPT_SCHEMA
from relayline.sinks.publish import receipts_of, send_messages
from relayline.sinks.publisher import PublisherFactory

# Receipts the relay writes: the receipt columns plus the delivery they relayed.
RELAY_RECEIPT_SCHEMA = T.StructType(
    [f for f in RECEIPT_SCHEMA.fields if f.name != "batch_id"]
    + [T.StructField("ack_id", T.StringType()), T.StructField("batch_id", T.LongType())]
)
QUARANTINE_SCHEMA = T.StructType(
    list(LANDING_SCHEMA.fields)
    + [T.StructField("reason", T.StringType()), T.StructField("batch_id", T.LongType())]
)


@dataclass(frozen=True)
class RelayFolders:
    """Checkpoint, receipts and quarantine folders of one relay."""

    checkpoint: str
    receipts: str
    quarantine: str

    @classmethod
    def under(cls, root: str) -> "RelayFolders":
        root = root.rstrip("/")
        return cls(f"{root}/checkpoint", f"{root}/receipts", f"{root}/quarantine")


def relay_batch(
    batch: DataFrame,
    batch_id: int,
    routes: DataFrame,
    factory: PublisherFactory,
    folders: RelayFolders,
    *,
    mode: str = "sequential",
    max_in_flight: int = 100,
    send_partitions: Optional[int] = None,
    along: Sequence[str] = (),
    after_send: Optional[Callable[[int], None]] = None,
) -> None:
    """Relay one micro-batch and record its quarantined rows and receipts.

    The routed batch is persisted for its two writes, so the landed files are
    read once. Writing the receipts is the only action that sends.
    ``after_send`` runs after the receipts are written and before the batch
    commits.
    """
    routed = with_reason(batch, routes).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (
            routed.where(F.col("reason").isNotNull())
            .select(*LANDING_COLUMNS, "reason")
            .write.mode("overwrite")
            .parquet(f"{folders.quarantine}/batch_id={batch_id}")
        )
        messages = outbound(routed, "ack_id")
        if send_partitions:
            messages = messages.repartition(send_partitions)
        sent = send_messages(messages, factory, mode=mode, max_in_flight=max_in_flight, along=along)
        (
            receipts_of(sent, batch_id, "ack_id")
            .drop("batch_id")
            .write.mode("overwrite")
            .parquet(f"{folders.receipts}/batch_id={batch_id}")
        )
    finally:
        routed.unpersist()
    if after_send is not None:
        after_send(batch_id)


def start_relay(
    stream: DataFrame,
    routes: DataFrame,
    factory: PublisherFactory,
    folders: RelayFolders,
    *,
    trigger_seconds: float = 10.0,
    available_now: bool = False,
    mode: str = "sequential",
    max_in_flight: int = 100,
    send_partitions: Optional[int] = None,
    along: Sequence[str] = (),
    after_send: Optional[Callable[[int], None]] = None,
) -> StreamingQuery:
    """Start the relay over a landing stream.

    With ``available_now`` the query relays everything landed so far in
    rate-limited batches and stops; otherwise it runs a micro-batch every
    ``trigger_seconds``. ``routes`` maps subscriptions to output topics
    (see :func:`relayline.operators.routing.relay_routes`). ``send_partitions``
    spreads each batch's sends over that many tasks (one client each) when
    the landed files are too few to give the wanted send parallelism. ``along``
    may hand ``ack_id`` to the publisher, whose own record then names deliveries.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        relay_batch(
            batch,
            batch_id,
            routes,
            factory,
            folders,
            mode=mode,
            max_in_flight=max_in_flight,
            send_partitions=send_partitions,
            along=along,
            after_send=after_send,
        )

    writer = stream.writeStream.option("checkpointLocation", folders.checkpoint).foreachBatch(each_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def read_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """The receipts a relay wrote, with ``batch_id`` from each batch's folder."""
    if not fsutil.exists(spark, folder):
        return spark.createDataFrame([], RELAY_RECEIPT_SCHEMA)
    return spark.read.schema(RELAY_RECEIPT_SCHEMA).option("basePath", folder).parquet(folder)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a relay set aside, with their reason and batch."""
    if not fsutil.exists(spark, folder):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).option("basePath", folder).parquet(folder)


def receipt_table(receipts: DataFrame) -> DataFrame:
    """Receipts with the receipt columns only."""
    return receipts.select(*RECEIPT_COLUMNS)


def start_relay_to_table(
    stream: DataFrame,
    routes: DataFrame,
    output: str,
    quarantine: str,
    checkpoint_root: str,
    *,
    trigger_seconds: float = 10.0,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Relay into a Parquet folder instead of a topic, exactly once per landed row.

    Two queries share the landing stream: eligible rows are appended to
    ``output`` by the file sink, whose checkpoint and commit log make the
    folder exactly-once across restarts; rows that cannot be sent are
    appended to ``quarantine`` with their reason.
    """
    routed = with_reason(stream, routes)
    sent = outbound(routed, "ack_id", "publish_time")
    bad = routed.where(F.col("reason").isNotNull()).select(*LANDING_COLUMNS, "reason")
    queries = []
    for df, path, name in ((sent, output, "output"), (bad, quarantine, "quarantine")):
        writer = (
            df.writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=f"{trigger_seconds} seconds"
        )
        queries.append(writer.start(path))
    return queries


def drain(query: StreamingQuery) -> None:
    """Wait until a running query has processed what is available, then stop it.

    A query on a processing-time trigger needs its next trigger to find that
    nothing is left, also after a restart. Errors of the query are raised.
    """
    if query.isActive:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
