"""Landing-table maintenance: validation, partitioned layout, retention, compaction,
de-duplication and the keyed message store."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from relayline.functions.timeutil import utc_date
from relayline.functions.topics import subscription_id
from relayline.operators import deliveries as D
from relayline.operators.routing import relay_routes, with_reason
from relayline.operators.stores import merge_message_batch, read_message_store
from relayline.schemas import LANDING_COLUMNS, LANDING_SCHEMA
from relayline.sinks.versioned import VersionedTable
from relayline.sources.landing_table import LandingTable
from relayline.sources.tables import read_table
from relayline.workspace import new_work_dir

LANDING = "pulled_messages"


def validate_landing(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Split landed rows into relay input and quarantine, recording counts per reason.

    One pass over the landing table writes ``verdict=valid`` (the relay input)
    and ``verdict=quarantine`` (invalid rows with their reason) under ``out``;
    ``reason_counts`` is then counted from the quarantine folder alone.
    Returns every row's verdict: ack_id, message_id, subscription, reason
    (null when valid).
    """
    out = (out or new_work_dir(spark, "landing-validation")).rstrip("/")
    checked = with_reason(read_table(spark, tables, LANDING), relay_routes(read_table(spark, tables, "subscriptions")))
    verdict = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    (
        checked.select(*LANDING_COLUMNS, "reason", verdict.alias("verdict"))
        .write.mode("overwrite")
        .partitionBy("verdict")
        .parquet(out)
    )
    written = spark.read.parquet(out)
    written.where(F.col("verdict") == "quarantine").groupBy("reason").count().write.mode("overwrite").parquet(
        f"{out}_reason_counts"
    )
    return written.select("ack_id", "message_id", "subscription", "reason")


def write_partitioned(landed: DataFrame, folder: str) -> None:
    """Write landed rows partitioned by subscription id and UTC publish date.

    Dynamic partition overwrite replaces only the partitions present in the
    input, so rewriting one date leaves the others alone. Adaptive execution
    splits a group that is too large for one task.
    """
    (
        landed.withColumn("sub_id", subscription_id("subscription"))
        .withColumn("publish_date", utc_date("publish_time"))
        .hint("rebalance", "sub_id", "publish_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sub_id", "publish_date")
        .parquet(folder)
    )


def partitioned_landing(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The landing table laid out by subscription id and publish date, read back."""
    folder = folder or new_work_dir(spark, "landing-partitioned")
    write_partitioned(read_table(spark, tables, LANDING), folder)
    # Declared types keep identifiers such as 007 as they are.
    schema = StructType([*LANDING_SCHEMA.fields]).add("sub_id", "string").add("publish_date", "date")
    return spark.read.schema(schema).parquet(folder)


RETENTION_AS_OF = datetime(2026, 3, 9, tzinfo=timezone.utc)


def purge_expired(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Land the table and purge, in place, the rows past their topic's retention as of 2026-03-09 UTC.

    Returns the kept rows' ack_id, subscription and publish_time.
    """
    table = LandingTable(spark, root or new_work_dir(spark, "landing-retention"))
    table.land(read_table(spark, tables, LANDING))
    table.purge(read_table(spark, tables, "subscriptions"), read_table(spark, tables, "topics"), RETENTION_AS_OF)
    return table.read().select("ack_id", "subscription", "publish_time")


def compacted_landing(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Land the table as many small files, compact it in place, and read it back."""
    table = LandingTable(spark, root or new_work_dir(spark, "landing-compaction"))
    landed = read_table(spark, tables, LANDING)
    table.land(landed.repartition(max(8, landed.rdd.getNumPartitions() * 4)))
    table.compact()
    return table.read().select(*LANDING_COLUMNS)


def deduplicate_landing(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the landing table with one copy of each distinct row; return the groups of copies."""
    out = out or new_work_dir(spark, "landing-dedup")
    landed = read_table(spark, tables, LANDING)
    D.deduplicated_landing(landed).write.mode("overwrite").parquet(out)
    return D.exact_duplicates(landed)


STORE_SPLIT = datetime(2026, 3, 5, tzinfo=timezone.utc)


def merge_message_store(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Upsert landed rows into a message store in two merges, split at 2026-03-05 UTC.

    Each merge appends the batch, pre-aggregated per message, as a delta of
    the store and swaps the store's pointer atomically; the store is read by
    folding its base and deltas.
    """
    table = VersionedTable(spark, store or new_work_dir(spark, "message-store"))
    landed = read_table(spark, tables, LANDING)
    split = F.lit(STORE_SPLIT)
    for part in (landed.where(F.col("received_at") < split), landed.where(F.col("received_at") >= split)):
        merge_message_batch(table, part)
    return read_message_store(table)
