"""Analytics over landed deliveries: duplicates, redeliveries, lateness, keys, sizes.

A *delivery* is one ack_id; rows equal in ack_id are copies written by a
repeated landing. A *message* is a (subscription, message_id). Every operator
aggregates with partial (map-side) aggregation, so a hot subscription, ordering
key or payload is combined in every map task before it is shuffled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relayline.functions.timeutil import MICROS_PER_HOUR, seconds_between, utc_date, utc_truncate
from relayline.functions.utf8 import is_well_formed_utf8
from relayline.operators.quantiles import exact_quantiles, relative_error_quantiles

MESSAGE_KEY = ["subscription", "message_id"]


def distinct_deliveries(landed: DataFrame) -> DataFrame:
    """One row per ack_id (copies of a repeated landing collapse)."""
    return landed.dropDuplicates(["ack_id"])


def unacked_deliveries(landed: DataFrame, acks: DataFrame) -> DataFrame:
    """Deliveries with no successful ack, and whether a later delivery of the message arrived."""
    deliveries = distinct_deliveries(landed).select("ack_id", "message_id", "subscription", "received_at")
    acked = acks.where((F.col("action") == "ack") & (F.col("result") == "ok")).select("ack_id")
    latest = deliveries.groupBy(*MESSAGE_KEY).agg(F.max("received_at").alias("_latest"))
    return (
        deliveries.join(acked, "ack_id", "left_anti")
        .join(latest, MESSAGE_KEY)
        .select(
            "ack_id",
            "message_id",
            "subscription",
            "received_at",
            (F.col("_latest") > F.col("received_at")).alias("redelivered"),
        )
    )


def first_deliveries(landed: DataFrame) -> DataFrame:
    """One row per message: its first delivery (earliest received_at, then smallest ack_id)."""
    first = F.min_by(
        F.struct("ack_id", "publish_time", "received_at", "data"), F.struct("received_at", "ack_id")
    )
    return (
        landed.groupBy(*MESSAGE_KEY)
        .agg(
            first.alias("_first"),
            F.max("received_at").alias("last_received_at"),
            F.count_distinct("ack_id").alias("deliveries"),
        )
        .select(
            *MESSAGE_KEY,
            F.col("_first.ack_id").alias("ack_id"),
            F.col("_first.publish_time").alias("publish_time"),
            F.col("_first.received_at").alias("received_at"),
            "last_received_at",
            "deliveries",
            F.col("_first.data").alias("data"),
        )
    )


def _row_identity(landed: DataFrame) -> list:
    """Grouping columns that make rows equal exactly when all their values are equal.

    Maps cannot be grouped on, so attributes are compared as their sorted entries.
    """
    cols = []
    for name in landed.columns:
        if name == "attributes":
            cols.append(F.array_sort(F.map_entries("attributes")).alias("_attributes"))
        else:
            cols.append(F.col(name))
    return cols


def copy_groups(landed: DataFrame) -> DataFrame:
    """Each distinct landed row once, with ``copies`` = how many times it was landed."""
    return landed.groupBy(*_row_identity(landed)).agg(
        F.count(F.lit(1)).alias("copies"), F.any_value("attributes").alias("attributes")
    )


def exact_duplicates(landed: DataFrame) -> DataFrame:
    """Groups of identical landed rows with more than one copy.

    Payloads are compared by SHA-256 and length (null stays null), so the
    shuffle carries a 32-byte digest instead of each payload.
    """
    keyed = landed.select(
        *[c for c in landed.columns if c != "data"],
        F.sha2("data", 256).alias("_data_sha256"),
        F.octet_length("data").alias("_data_len"),
    )
    return (
        keyed.groupBy(*_row_identity(keyed))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("ack_id", "message_id", "subscription", "copies")
    )


def deduplicated_landing(landed: DataFrame) -> DataFrame:
    """The landing table with one copy of every distinct row, columns unchanged."""
    return copy_groups(landed).select(*landed.columns)


def redelivery_report(landed: DataFrame) -> DataFrame:
    """Per subscription: deliveries, messages, redelivered messages and attempts reached."""
    per_message = landed.groupBy(*MESSAGE_KEY).agg(
        F.count_distinct("ack_id").alias("_acks"), F.max("delivery_attempt").alias("_attempt")
    )
    return (
        per_message.groupBy("subscription")
        .agg(
            F.sum("_acks").cast("bigint").alias("deliveries"),
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("_acks") > 1).alias("redelivered"),
            F.max("_attempt").alias("max_attempt"),
        )
        .select(
            "subscription",
            "deliveries",
            "messages",
            "redelivered",
            (F.col("deliveries") - F.col("messages")).alias("extra_deliveries"),
            "max_attempt",
            (F.col("redelivered") / F.col("messages")).cast("double").alias("redelivered_share"),
        )
    )


def orphan_messages(landed: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per subscription value unknown to the configuration: rows, messages, time span."""
    known = subscriptions.select("subscription")
    return (
        landed.join(known, "subscription", "left_anti")
        .groupBy("subscription")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("message_id").alias("messages"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def late_deliveries_by_day(landed: DataFrame, late_after_s: int = 600) -> DataFrame:
    """Per subscription and UTC publish day: deliveries pulled more than ``late_after_s`` after publish."""
    lag_us = F.unix_micros("received_at") - F.unix_micros("publish_time")
    return (
        distinct_deliveries(landed)
        .select("subscription", "message_id", utc_date("publish_time").alias("day"), lag_us.alias("_lag"))
        .where(F.col("_lag") > F.lit(late_after_s * 1_000_000))
        .groupBy("subscription", "day")
        .agg(
            F.count(F.lit(1)).alias("late"),
            F.count_distinct("message_id").alias("late_messages"),
            F.floor(F.max("_lag") / F.lit(1_000_000)).cast("bigint").alias("max_late_s"),
        )
    )


def hot_ordering_keys(landed: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` ordering keys by deliveries, with their share of keyed traffic."""
    keyed = distinct_deliveries(landed).where(F.col("ordering_key") != "")
    per_key = keyed.groupBy("ordering_key").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("subscription", "message_id").alias("messages"),
    )
    total = keyed.agg(F.count(F.lit(1))).scalar()
    order = [F.col("deliveries").desc(), F.col("ordering_key").asc()]
    ranked = per_key.orderBy(*order).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "ordering_key",
        "deliveries",
        "messages",
        (F.col("deliveries") / total).cast("double").alias("share"),
    )


def payload_repeats(landed: DataFrame) -> DataFrame:
    """Payloads (compared as raw bytes) carried by more than one distinct message."""
    with_hash = landed.where(F.col("data").isNotNull()).select(
        "subscription",
        "message_id",
        F.md5("data").alias("payload_md5"),
        F.sha2("data", 256).alias("_sha256"),
        F.octet_length("data").cast("bigint").alias("n_bytes"),
    )
    return (
        with_hash.groupBy("payload_md5", "_sha256", "n_bytes")
        .agg(
            F.count_distinct("subscription", "message_id").alias("messages"),
            F.count_distinct("subscription").alias("subscriptions"),
        )
        .where(F.col("messages") > 1)
        .select("payload_md5", "n_bytes", "messages", "subscriptions")
    )


def payload_size_profile(landed: DataFrame) -> DataFrame:
    """Per subscription: rows, null/empty payloads, byte totals, mean and nearest-rank p99."""
    size = F.octet_length("data").cast("bigint")
    base = landed.select("subscription", size.alias("_size"))
    return exact_quantiles(
        base,
        ["subscription"],
        "_size",
        {"p99_bytes": 0.99},
        method="nearest_rank",
        extra_aggs=(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_size").isNull()).alias("null_payloads"),
            F.count_if(F.col("_size") == 0).alias("empty_payloads"),
            F.sum("_size").cast("bigint").alias("total_bytes"),
            F.max("_size").cast("bigint").alias("max_bytes"),
            (F.sum("_size") / F.count("_size")).cast("double").alias("mean_bytes"),
        ),
    )


def normalised_text(value) -> F.Column:
    """Value trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(value, r"^\s+|\s+$", ""))


def content_type_mix(landed: DataFrame) -> DataFrame:
    """Per subscription and declared content type: deliveries, empty, invalid UTF-8, null.

    The payload checks are evaluated before copies are collapsed by ack_id,
    so only small flags, not payloads, are shuffled.
    """
    declared = normalised_text(F.col("attributes").getItem("content_type"))
    flags = landed.select(
        "ack_id",
        "subscription",
        F.when(declared != "", declared).alias("content_type"),
        (F.octet_length("data") == 0).alias("_empty"),
        (F.col("data").isNotNull() & ~is_well_formed_utf8("data")).alias("_invalid"),
        F.col("data").isNull().alias("_null"),
    )
    return (
        flags.dropDuplicates(["ack_id"])
        .groupBy("subscription", "content_type")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if("_empty").alias("empty"),
            F.count_if("_invalid").alias("invalid_utf8"),
            F.count_if("_null").alias("null_payloads"),
        )
    )


def attribute_key_profile(landed: DataFrame) -> DataFrame:
    """Per attribute key: deliveries holding it and distinct values before/after normalising."""
    entries = distinct_deliveries(landed).select(F.explode("attributes").alias("attr_key", "_value"))
    return entries.groupBy("attr_key").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("_value").alias("distinct_values"),
        F.count_distinct(normalised_text(F.col("_value"))).alias("distinct_normalised"),
        F.count_if(F.col("_value").isNull()).alias("null_values"),
    )


def delivery_lag_percentiles(landed: DataFrame, relative_accuracy: float = 0.005) -> DataFrame:
    """Per subscription and publish hour: deliveries and sketched p50/p95/p99 of publish-to-pull lag."""
    lags = distinct_deliveries(landed).select(
        "subscription",
        utc_truncate("publish_time", MICROS_PER_HOUR).alias("hour_start"),
        seconds_between("publish_time", "received_at").alias("lag_s"),
    )
    sketch = relative_error_quantiles(
        lags,
        ["subscription", "hour_start"],
        "lag_s",
        {"p50_lag_s": 0.5, "p95_lag_s": 0.95, "p99_lag_s": 0.99},
        relative_accuracy=relative_accuracy,
    )
    return sketch.select(
        "subscription", "hour_start", F.col("n").alias("deliveries"), "p50_lag_s", "p95_lag_s", "p99_lag_s"
    )


def distinct_messages_per_hour(landed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per subscription and arrival hour: HLL estimate of distinct message ids and exact row count.

    The per-hour HLL sketches are mergeable, so day or week figures can be
    rolled up from them without rereading the landing table.
    """
    return (
        landed.groupBy("subscription", utc_truncate("received_at", MICROS_PER_HOUR).alias("hour_start"))
        .agg(F.hll_sketch_agg("message_id", lg_config_k).alias("_sketch"), F.count(F.lit(1)).alias("rows"))
        .select(
            "subscription",
            "hour_start",
            F.hll_sketch_estimate("_sketch").cast("double").alias("approx_messages"),
            "rows",
        )
    )


def past_retention(landed: DataFrame, subscriptions: DataFrame, topics: DataFrame, as_of: datetime) -> DataFrame:
    """Landed rows with ``_purge`` = older than their source topic's retention as of ``as_of``."""
    retention = subscriptions.select("subscription", "topic").join(
        topics.select("topic", "retention_hours"), "topic"
    ).select("subscription", "retention_hours")
    cutoff_us = F.lit(int(as_of.timestamp() * 1_000_000)) - F.col("retention_hours").cast("bigint") * 3_600_000_000
    purge = F.col("retention_hours").isNotNull() & (F.unix_micros("publish_time") < cutoff_us)
    return landed.join(retention, "subscription", "left").withColumn(
        "_purge", F.coalesce(purge, F.lit(False))
    )
