"""Keyed stores kept up to date by merging batches: messages and clean receipts.

Rows are combined per key with functions that are associative, commutative
and idempotent (min, max by a total order, set union). So merging batch by
batch equals one merge of everything, merging a batch twice changes nothing,
and order does not matter. Groups are one key each, so no group is large.

That also lets a store be kept as a base folder plus delta folders: a merge
appends the batch's rows, pre-aggregated per key, as one delta (cost of the
batch, not of the store); reading folds all folders; compaction writes the
folded rows as the new base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayline.functions.timeutil import utc_text
from relayline.functions.topics import short_topic_id

MESSAGE_STORE_COLUMNS = [
    "subscription",
    "message_id",
    "publish_time",
    "first_received_at",
    "last_received_at",
    "last_ack_id",
    "delivery_attempt",
    "deliveries",
    "data",
]


def message_store_rows(landed: DataFrame) -> DataFrame:
    """Landed rows in store form: one entry per row, before merging."""
    return landed.select(
        "subscription",
        "message_id",
        "publish_time",
        F.col("received_at").alias("first_received_at"),
        F.col("received_at").alias("last_received_at"),
        F.col("ack_id").alias("last_ack_id"),
        "delivery_attempt",
        F.array("ack_id").alias("ack_ids"),
        "data",
    )


STORE_ROW_COLUMNS = [
    "subscription",
    "message_id",
    "publish_time",
    "first_received_at",
    "last_received_at",
    "last_ack_id",
    "delivery_attempt",
    "ack_ids",
    "data",
]


def merge_messages(store: DataFrame | None, landed: DataFrame | None) -> DataFrame:
    """Store after merging landed rows: per message the latest delivery and counts.

    Latest delivery = greatest received_at, ties to the greatest ack_id; the
    store keeps the set of ack_ids seen so that deliveries stays a distinct count.
    """
    columns = STORE_ROW_COLUMNS
    parts = []
    if store is not None:
        parts.append(store.select(*columns))
    if landed is not None:
        parts.append(message_store_rows(landed))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    latest = F.max_by(
        F.struct("last_received_at", "last_ack_id", "delivery_attempt", "data", "publish_time"),
        F.struct("last_received_at", "last_ack_id"),
    )
    merged = rows.groupBy("subscription", "message_id").agg(
        latest.alias("_l"),
        F.min("first_received_at").alias("first_received_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ack_ids")))).alias("ack_ids"),
    )
    return merged.select(
        "subscription",
        "message_id",
        F.col("_l.publish_time").alias("publish_time"),
        "first_received_at",
        F.col("_l.last_received_at").alias("last_received_at"),
        F.col("_l.last_ack_id").alias("last_ack_id"),
        F.col("_l.delivery_attempt").alias("delivery_attempt"),
        F.size("ack_ids").cast("bigint").alias("deliveries"),
        "ack_ids",
        F.col("_l.data").alias("data"),
    )


RECEIPT_STORE_COLUMNS = ["topic", "output_message_id", "confirmed_at", "confirmed_at_text", "payload_md5", "batch_id"]


def merge_receipts(store: DataFrame | None, receipts: DataFrame | None) -> DataFrame:
    """Clean receipts after merging a batch: one row per (topic short id, output message).

    The kept receipt is the earliest confirmation, ties to the smallest batch_id;
    its time text is rewritten in UTC.
    """
    columns = ["topic", "output_message_id", "confirmed_at", "payload_md5", "batch_id"]
    parts = []
    if store is not None:
        parts.append(store.select(*columns))
    if receipts is not None:
        parts.append(receipts.select(short_topic_id("topic").alias("topic"), *columns[1:]))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    kept = F.min_by(F.struct("confirmed_at", "payload_md5", "batch_id"), F.struct("confirmed_at", "batch_id"))
    return (
        rows.groupBy("topic", "output_message_id")
        .agg(kept.alias("_k"))
        .select(
            "topic",
            "output_message_id",
            F.col("_k.confirmed_at").alias("confirmed_at"),
            utc_text("_k.confirmed_at").alias("confirmed_at_text"),
            F.col("_k.payload_md5").alias("payload_md5"),
            F.col("_k.batch_id").alias("batch_id"),
        )
    )


def fold_messages(rows: DataFrame) -> DataFrame:
    """The message store from any mix of base and delta rows in store form."""
    return merge_messages(rows, None)


def merge_message_batch(table, landed: DataFrame) -> None:
    """Merge landed rows into a :class:`~relayline.sinks.versioned.VersionedTable` store
    by appending them, pre-aggregated per message, as one delta folder."""
    table.append(merge_messages(None, landed))


def read_message_store(table) -> DataFrame | None:
    rows = table.read()
    return None if rows is None else fold_messages(rows).select(*MESSAGE_STORE_COLUMNS)


def compact_message_store(table) -> str:
    """Fold base and deltas into a new base folder, swapped in atomically."""
    paths = table.current_paths()
    return table.commit(fold_messages(table.read(paths=paths)), replaces=paths)


def fold_receipts(rows: DataFrame) -> DataFrame:
    return merge_receipts(rows, None)


def merge_receipt_batch(table, receipts: DataFrame) -> None:
    """Merge receipts into a clean receipts store by appending one pre-aggregated delta."""
    table.append(merge_receipts(None, receipts))


def read_receipt_store(table) -> DataFrame | None:
    rows = table.read()
    return None if rows is None else fold_receipts(rows).select(*RECEIPT_STORE_COLUMNS)
