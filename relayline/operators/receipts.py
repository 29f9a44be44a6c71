"""Receipt analytics: reconciliation against landed rows, repeats, time checks, throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayline.functions.timeutil import (
    MICROS_PER_MINUTE,
    RECEIPT_TIME_FORMAT,
    parse_utc_text,
    utc_text,
    utc_truncate,
)
from relayline.functions.topics import short_topic_id
from relayline.functions.utf8 import repair_utf8
from relayline.operators.quantiles import exact_quantiles


def normalised_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts with ``topic`` reduced to its short id."""
    return receipts.withColumn("topic", short_topic_id("topic"))


def expected_sends(landed: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Landed rows the relay should have sent, with relay topic and repaired-payload MD5.

    Includes ``publish_time`` and ``received_at`` of each row; copies of a
    repeated landing stay separate because each copy is sent.
    """
    routes = subscriptions.where(F.col("relay_topic").isNotNull()).select("subscription", "relay_topic")
    return (
        landed.where(F.col("data").isNotNull())
        .join(routes, "subscription")
        .select(
            F.col("relay_topic").alias("topic"),
            F.md5(repair_utf8("data")).alias("payload_md5"),
            "publish_time",
            "received_at",
            "subscription",
        )
    )


def reconcile(landed: DataFrame, subscriptions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per (topic, payload MD5): expected sends vs recorded output messages, where they differ."""
    recs = normalised_receipts(receipts)
    topics = recs.select("topic").distinct()
    expected = (
        expected_sends(landed, subscriptions)
        .join(topics, "topic", "left_semi")
        .groupBy("topic", "payload_md5")
        .agg(F.count(F.lit(1)).alias("expected"))
    )
    recorded = recs.groupBy("topic", "payload_md5").agg(F.count_distinct("output_message_id").alias("recorded"))
    both = expected.join(recorded, ["topic", "payload_md5"], "full").select(
        "topic",
        "payload_md5",
        F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce("recorded", F.lit(0)).cast("bigint").alias("recorded"),
    )
    return both.where(F.col("expected") != F.col("recorded")).withColumn(
        "status", F.when(F.col("recorded") < F.col("expected"), "missing").otherwise("surplus")
    )


def repeated_receipts(receipts: DataFrame) -> DataFrame:
    """Output messages confirmed more than once."""
    return (
        normalised_receipts(receipts)
        .groupBy("topic", "output_message_id")
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.min("confirmed_at").alias("first_confirmed_at"),
            F.max("confirmed_at").alias("last_confirmed_at"),
            F.count_distinct("batch_id").alias("batches"),
        )
        .where(F.col("receipts") > 1)
    )


def time_text_mismatches(receipts: DataFrame) -> DataFrame:
    """Receipts whose time text is missing or is not their timestamp rendered in UTC."""
    expected = utc_text("confirmed_at")
    text_at = parse_utc_text("confirmed_at_text", RECEIPT_TIME_FORMAT)
    confirmed_ms = F.floor(F.unix_micros("confirmed_at") / F.lit(1000)) * 1000
    offset = F.round((F.unix_micros(text_at) - confirmed_ms) / F.lit(float(MICROS_PER_MINUTE)))
    return receipts.where(F.col("confirmed_at_text").isNull() | (F.col("confirmed_at_text") != expected)).select(
        "output_message_id",
        "confirmed_at",
        "confirmed_at_text",
        F.when(F.col("confirmed_at_text").isNull(), "missing").otherwise("mismatch").alias("status"),
        F.when(F.col("confirmed_at_text").isNotNull(), offset).cast("int").alias("offset_minutes"),
    )


def batch_summary(receipts: DataFrame) -> DataFrame:
    """Per relay micro-batch: receipts, distinct sends, payloads, topics and time span."""
    return (
        normalised_receipts(receipts)
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.count_distinct("output_message_id").alias("sends"),
            F.count_distinct("payload_md5").alias("payloads"),
            F.count_distinct("topic").alias("topics"),
            F.min("confirmed_at").alias("first_confirmed_at"),
            F.max("confirmed_at").alias("last_confirmed_at"),
        )
    )


def first_confirmations(receipts: DataFrame) -> DataFrame:
    """Each (topic, output message) once, at its earliest confirmation."""
    return (
        normalised_receipts(receipts)
        .groupBy("topic", "output_message_id")
        .agg(F.min("confirmed_at").alias("confirmed_at"))
    )


def topic_throughput(receipts: DataFrame) -> DataFrame:
    """Confirmed sends per topic per UTC minute, each output message counted once."""
    return (
        first_confirmations(receipts)
        .groupBy("topic", utc_truncate("confirmed_at", MICROS_PER_MINUTE).alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("sends"))
    )


def end_to_end_latency(
    landed: DataFrame, subscriptions: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Per topic: publish-to-confirmation latency for payloads that identify one landed row."""
    unique_rows = (
        expected_sends(landed, subscriptions)
        .groupBy("topic", "payload_md5")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("publish_time").alias("publish_time"))
        .where(F.col("_rows") == 1)
    )
    confirmed = (
        normalised_receipts(receipts)
        .groupBy("topic", "payload_md5")
        .agg(F.min("confirmed_at").alias("_confirmed"))
    )
    lat = unique_rows.join(confirmed, ["topic", "payload_md5"]).select(
        "topic", (F.unix_micros("_confirmed") - F.unix_micros("publish_time")).alias("_us")
    )
    stats = exact_quantiles(
        lat,
        ["topic"],
        "_us",
        {"_p50": 0.5, "_p99": 0.99},
        extra_aggs=(
            F.count(F.lit(1)).alias("matched"),
            (F.max("_us") / F.lit(1e6)).cast("double").alias("max_latency_s"),
        ),
    )
    return stats.select(
        "topic",
        "matched",
        (F.col("_p50") / F.lit(1e6)).alias("p50_latency_s"),
        (F.col("_p99") / F.lit(1e6)).alias("p99_latency_s"),
        "max_latency_s",
    )
