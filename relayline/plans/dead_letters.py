"""Dead letters: moving messages there that used up their delivery attempts, and sending them back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayline import fsutil
from relayline.functions.timeutil import MICROS_PER_HOUR, utc_truncate
from relayline.operators.acks import dead_lettered
from relayline.sinks.publish import receipts_of, send_messages
from relayline.sinks.publisher import FilePublisherFactory
from relayline.sources.subscription import FileAcknowledgerFactory, acknowledge_at_source
from relayline.sources.tables import read_table
from relayline.workspace import new_work_dir


def route_dead_letters(
    spark: SparkSession, tables: str, root: str | None = None, publisher=None, acknowledger=None
) -> DataFrame:
    """Publish dead-lettered messages, payload unchanged, to their subscription's
    dead-letter topic, then acknowledge their last delivery on the source subscription.

    The dead-lettered set is written once and everything else reads it back,
    so the sends, receipts and acknowledgements agree. A delivery is
    acknowledged only once its dead-letter send has a receipt, by the client that
    ``acknowledger(subscription)`` makes; messages with a null payload cannot be
    published, go to ``quarantine`` and are left unacknowledged.
    """
    root = (root or new_work_dir(spark, "dead-letters")).rstrip("/")
    dead_lettered(
        read_table(spark, tables, "pulled_messages"),
        read_table(spark, tables, "ack_events"),
        read_table(spark, tables, "subscriptions"),
    ).write.mode("overwrite").parquet(f"{root}/dead_lettered")
    rows = spark.read.parquet(f"{root}/dead_lettered")
    rows.where(F.col("data").isNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    messages = rows.where(F.col("data").isNotNull()).select(
        F.col("dead_letter_topic").alias("topic"), "data", "ack_id", F.md5("data").alias("payload_md5")
    )
    sent = send_messages(messages, publisher or FilePublisherFactory(f"{root}/topic"))
    receipts_of(sent, 0, "ack_id").write.mode("overwrite").parquet(f"{root}/receipts")
    confirmed = spark.read.parquet(f"{root}/receipts").select("ack_id")
    acknowledge_at_source(
        rows.select("subscription", "ack_id").join(confirmed, "ack_id", "left_semi"),
        acknowledger or FileAcknowledgerFactory(f"{root}/acks"),
    )
    return rows


REPLAY_SCHEMA = "letter_id bigint, topic string, replayed_at timestamp, result string, payload_md5 string"


def _sent_back(replays: DataFrame) -> DataFrame:
    """Letters and the topics that took them."""
    return replays.where("result = 'ok'").select("letter_id", F.col("topic").alias("source_topic")).distinct()


def backlog_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Per dead-letter topic and hour: messages routed there, and how many went back to their source since."""
    letters = read_table(spark, tables, "dead_letters").select("letter_id", "dead_letter_topic", "source_topic", "routed_at")
    replayed = _sent_back(read_table(spark, tables, "dead_letter_replays")).withColumn("replayed", F.lit(1))
    found = letters.dropDuplicates(["letter_id"]).join(replayed, ["letter_id", "source_topic"], "left")
    return found.groupBy("dead_letter_topic", utc_truncate("routed_at", MICROS_PER_HOUR).alias("hour")).agg(
        F.count("*").alias("routed"), F.count("replayed").alias("replayed")
    )


def replay_dead_letters(spark: SparkSession, tables: str, root: str | None = None, publisher=None) -> DataFrame:
    """Send every dead letter that hasn't gone back yet to the topic it came from, its bytes unchanged.

    Each run appends a record per confirmed send under ``root/replays`` and counts those of earlier runs with
    the same root as gone back, so it sends only what is left. Letters without a source topic or a payload
    go to ``root/quarantine``. Returns the sends of this run.
    """
    root = (root or new_work_dir(spark, "dead-letter-replay")).rstrip("/")
    records = f"{root}/replays"
    replayed = _sent_back(read_table(spark, tables, "dead_letter_replays"))
    if fsutil.exists(spark, records):
        earlier = spark.read.schema(REPLAY_SCHEMA).option("recursiveFileLookup", "true").parquet(records)
        replayed = replayed.unionByName(_sent_back(earlier))
    waiting = read_table(spark, tables, "dead_letters").join(replayed, ["letter_id", "source_topic"], "left_anti")
    waiting = waiting.dropDuplicates(["letter_id"])
    sendable = F.col("source_topic").isNotNull() & F.col("data").isNotNull()
    waiting.where(~sendable).write.mode("overwrite").parquet(f"{root}/quarantine")
    messages = waiting.where(sendable).select(
        F.col("source_topic").alias("topic"), "data", "letter_id", F.md5("data").alias("payload_md5")
    )
    run = f"{records}/run-{uuid.uuid4().hex}"
    sent = send_messages(messages, publisher or FilePublisherFactory(f"{root}/topic"))
    sent.select("letter_id", "topic", F.col("confirmed_at").alias("replayed_at"), F.lit("ok").alias("result"), "payload_md5").write.parquet(run)
    return spark.read.schema(REPLAY_SCHEMA).parquet(run).select("letter_id", "topic", "payload_md5")
