"""Receipt and relay-log jobs: reconciliation, repeats, time checks, throughput,
latency, log parsing, error summaries and the clean receipts store."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayline.operators import logs as L
from relayline.operators import receipts as R
from relayline.operators.stores import merge_receipt_batch, read_receipt_store
from relayline.sinks.versioned import VersionedTable
from relayline.sources.tables import read_table
from relayline.workspace import new_work_dir

LANDING = "pulled_messages"


def _receipts(spark, tables):
    return read_table(spark, tables, "relay_receipts")


def reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Missing and surplus sends per output topic and payload."""
    return R.reconcile(
        read_table(spark, tables, LANDING), read_table(spark, tables, "subscriptions"), _receipts(spark, tables)
    )


def repeated_confirmations(spark: SparkSession, tables: str) -> DataFrame:
    """Output messages whose confirmation was recorded more than once."""
    return R.repeated_receipts(_receipts(spark, tables))


def receipt_time_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Receipts whose time text is missing or not their UTC timestamp."""
    return R.time_text_mismatches(_receipts(spark, tables))


def batch_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Confirmations, sends, payloads and time span per relay micro-batch."""
    return R.batch_summary(_receipts(spark, tables))


def throughput_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Confirmed sends per output topic and minute."""
    return R.topic_throughput(_receipts(spark, tables))


def publish_to_confirm_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Publish-to-confirmation latency per output topic."""
    return R.end_to_end_latency(
        read_table(spark, tables, LANDING), read_table(spark, tables, "subscriptions"), _receipts(spark, tables)
    )


def log_receipts(spark: SparkSession, tables: str) -> DataFrame:
    """Receipt rows parsed from the legacy relay's log lines."""
    return L.parse_receipt_lines(read_table(spark, tables, "relay_log"))


def log_publish_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly failed sends per host, topic and error code from the relay log."""
    return L.publish_errors(read_table(spark, tables, "relay_log"))


def log_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Expected sends of the legacy relay against the receipts it logged, per topic and day."""
    return L.log_reconciliation(
        read_table(spark, tables, LANDING), read_table(spark, tables, "subscriptions"), read_table(spark, tables, "relay_log")
    )


MERGE_SPLIT = datetime(2026, 3, 5, tzinfo=timezone.utc)


def merge_receipts_in_two_batches(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Upsert the receipts into a clean receipts table in two merges, split at 2026-03-05 UTC.

    Each merge appends one pre-aggregated delta and swaps the table's pointer
    atomically; reading folds base and deltas into one row per output message.
    """
    table = VersionedTable(spark, store or new_work_dir(spark, "receipt-store"))
    receipts = _receipts(spark, tables)
    split = F.lit(MERGE_SPLIT)
    for part in (receipts.where(F.col("confirmed_at") < split), receipts.where(F.col("confirmed_at") >= split)):
        merge_receipt_batch(table, part)
    return read_receipt_store(table)
