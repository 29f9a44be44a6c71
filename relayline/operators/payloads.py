"""Per-row payload transforms: projection, UTF-8 decode/encode, outbound messages,
emptiness, byte-level views and the validity checks the relay relies on.

All of them are narrow (no shuffle) and compile to JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayline.functions.topics import topic_path
from relayline.functions.utf8 import (
    decode_utf8,
    encode_utf8,
    is_well_formed_utf8,
    repair_utf8,
    well_formed_prefix_length,
)


def project_payload(landed: DataFrame) -> DataFrame:
    """Only the payload bytes of each landed row; the envelope is dropped."""
    return landed.select("data")


def decode_payloads(landed: DataFrame) -> DataFrame:
    """``ack_id`` and the payload decoded as UTF-8 with U+FFFD for ill-formed bytes."""
    return landed.select("ack_id", decode_utf8("data").alias("text"))


def encode_payloads(landed: DataFrame) -> DataFrame:
    """Decoded payload text encoded back to UTF-8, with its size and MD5."""
    data = encode_utf8(decode_utf8("data"))
    return landed.select("ack_id", data.alias("data")).select(
        "ack_id",
        "data",
        F.octet_length("data").cast("bigint").alias("n_bytes"),
        F.md5("data").alias("payload_md5"),
    )


def build_messages(landed: DataFrame, project: str, topic_id: str) -> DataFrame:
    """Payload-only outbound messages for one topic: ``topic`` path and repaired ``data``."""
    return landed.select(
        topic_path(F.lit(project), F.lit(topic_id)).alias("topic"), repair_utf8("data").alias("data")
    )


def flag_empty_payloads(landed: DataFrame) -> DataFrame:
    """``is_empty`` for every row (null for a null payload); nothing is filtered."""
    return landed.select("ack_id", (F.octet_length("data") == 0).alias("is_empty"))


def explode_payload_bytes(landed: DataFrame) -> DataFrame:
    """One row per raw payload byte: 0-based ``pos`` and the byte as a signed 8-bit value."""
    pairs = F.regexp_extract_all(F.hex("data"), F.lit("(..)"), 1)
    exploded = landed.select("ack_id", F.posexplode(pairs).alias("pos", "h"))
    unsigned = F.conv("h", 16, 10).cast("int")
    return exploded.select(
        "ack_id",
        F.col("pos").cast("bigint").alias("pos"),
        F.when(unsigned >= 128, unsigned - 256).otherwise(unsigned).alias("byte_value"),
    )


def malformed_payloads(landed: DataFrame) -> DataFrame:
    """Rows whose non-null payload is not well-formed UTF-8, with the first bad offset.

    Keeps the raw ``data`` so quarantined rows can be written with their bytes.
    """
    return landed.where(F.col("data").isNotNull() & ~is_well_formed_utf8("data")).select(
        "ack_id",
        "subscription",
        F.octet_length("data").cast("bigint").alias("n_bytes"),
        well_formed_prefix_length("data").alias("good_prefix"),
        F.col("attributes").getItem("content_type").alias("content_type"),
        "data",
    )


def idempotence_by_subscription(landed: DataFrame) -> DataFrame:
    """Per subscription: payloads repaired once and twice, and how many the relay changes."""
    raw = F.col("data")
    once = repair_utf8(raw)
    twice = repair_utf8(once)
    return (
        landed.where(raw.isNotNull())
        .select("subscription", raw.alias("raw"), once.alias("r1"), twice.alias("r2"))
        .groupBy("subscription")
        .agg(
            F.count(F.lit(1)).alias("payloads"),
            F.count_if(F.col("r1") != F.col("raw")).alias("changed"),
            F.count_if(F.col("r2") == F.col("r1")).alias("stable"),
            F.sum(F.octet_length("r1") - F.octet_length("raw")).cast("bigint").alias("grown_bytes"),
        )
    )
