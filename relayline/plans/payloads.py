"""Payload jobs over the landing table: projection, UTF-8 decode/encode, outbound
messages, emptiness, byte views, malformed-payload quarantine, idempotence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relayline.operators import payloads as P
from relayline.sources.tables import read_table
from relayline.workspace import new_work_dir

LANDING = "pulled_messages"


def payload_only(spark: SparkSession, tables: str) -> DataFrame:
    """Each landed row's payload bytes, envelope dropped."""
    return P.project_payload(read_table(spark, tables, LANDING))


def decoded_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Each landed row's payload as text, ill-formed UTF-8 replaced by U+FFFD."""
    return P.decode_payloads(read_table(spark, tables, LANDING))


def encoded_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded payload text back as UTF-8 bytes, with size and MD5."""
    return P.encode_payloads(read_table(spark, tables, LANDING))


def messages_for_demo_out(spark: SparkSession, tables: str) -> DataFrame:
    """Outbound messages for topic ``out`` of project ``demo``, one per landed row."""
    return P.build_messages(read_table(spark, tables, LANDING), "demo", "out")


def empty_payload_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each landed payload is empty; no row is dropped."""
    return P.flag_empty_payloads(read_table(spark, tables, LANDING))


def payload_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """One row per raw payload byte as a signed value."""
    return P.explode_payload_bytes(read_table(spark, tables, LANDING))


def quarantine_malformed_utf8(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Set aside payloads that are not well-formed UTF-8, with their raw bytes.

    The quarantined rows are written to ``out`` (a fresh work folder by
    default) and read back without the bytes.
    """
    out = out or new_work_dir(spark, "malformed-utf8")
    P.malformed_payloads(read_table(spark, tables, LANDING)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).drop("data")


def relay_idempotence(spark: SparkSession, tables: str) -> DataFrame:
    """Per subscription: how many payloads the relay changes, and that repairing twice is stable."""
    return P.idempotence_by_subscription(read_table(spark, tables, LANDING))
