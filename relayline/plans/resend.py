"""Resending payloads whose receipts are missing, until reconciliation is clean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayline import fsutil
from relayline.functions.topics import topic_path
from relayline.functions.utf8 import repair_utf8
from relayline.operators.receipts import reconcile
from relayline.sinks.publish import receipts_of, send_messages
from relayline.sinks.publisher import FilePublisherFactory
from relayline.sources.tables import read_table
from relayline.workspace import new_work_dir

PAIR = ["topic", "payload_md5"]


def payload_per_pair(landed: DataFrame, subscriptions: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each ``wanted`` (relay topic, repaired-payload MD5): the output path and the repaired bytes.

    Other payloads are left out before the grouping, so they are not shuffled by it.
    """
    routes = subscriptions.where(F.col("relay_topic").isNotNull()).select("subscription", "project", "relay_topic")
    repaired = (
        landed.where(F.col("data").isNotNull())
        .join(routes, "subscription")
        .select(
            F.col("relay_topic").alias("topic"),
            topic_path("project", "relay_topic").alias("path"),
            repair_utf8("data").alias("data"),
            "ack_id",
        )
        .withColumn("payload_md5", F.md5("data"))
        .join(wanted.select(*PAIR), PAIR, "left_semi")
    )
    return repaired.groupBy(*PAIR).agg(F.min_by(F.struct("path", "data"), "ack_id").alias("_p")).select(
        *PAIR, F.col("_p.path").alias("path"), F.col("_p.data").alias("data")
    )


def resend_until_reconciled(
    spark: SparkSession,
    landed: DataFrame,
    subscriptions: DataFrame,
    receipts: DataFrame,
    root: str,
    *,
    max_rounds: int = 5,
    publisher=None,
) -> DataFrame:
    """Resend missing copies round by round, appending receipts, until nothing is missing.

    Expected sends and the originally recorded receipts are counted once per
    (topic, payload) and stored; each round then only adds the receipts of
    earlier resends, sends ``expected - recorded`` copies of every pair still
    missing, and appends their receipts under ``root/resent/round=<n>``.
    Surplus pairs are never resent. Returns, per pair missing at the start,
    ``resent``, ``rounds`` and ``missing_after`` (floored at 0).
    """
    factory = publisher or FilePublisherFactory(f"{root}/topic")
    resent_dir = f"{root}/resent"
    reconcile(landed, subscriptions, receipts).where(F.col("status") == "missing").select(
        *PAIR, "expected", "recorded"
    ).write.mode("overwrite").parquet(f"{root}/start")
    start = spark.read.parquet(f"{root}/start")
    payload_per_pair(landed, subscriptions, start).write.mode("overwrite").parquet(f"{root}/payloads")
    payloads = spark.read.parquet(f"{root}/payloads")

    def still_missing() -> DataFrame:
        counts = start.select(*PAIR, "expected", "recorded")
        if fsutil.exists(spark, resent_dir):
            more = spark.read.parquet(resent_dir).groupBy(*PAIR).agg(
                F.count_distinct("output_message_id").alias("_more")
            )
            counts = counts.join(more, PAIR, "left").select(
                *PAIR, "expected", (F.col("recorded") + F.coalesce("_more", F.lit(0))).alias("recorded")
            )
        return counts.select(*PAIR, (F.col("expected") - F.col("recorded")).alias("_left"))

    for r in range(1, max_rounds + 1):
        todo = (
            still_missing()
            .where(F.col("_left") > 0)
            .join(payloads, PAIR)
            .select(
                F.col("path").alias("topic"),
                "data",
                "payload_md5",
                F.explode(F.sequence(F.lit(1), F.col("_left").cast("int"))).alias("_copy"),
            )
        )
        todo.write.mode("overwrite").parquet(f"{root}/todo-{r}")
        todo = spark.read.parquet(f"{root}/todo-{r}")
        if todo.limit(1).count() == 0:
            break
        sent = send_messages(todo.drop("_copy"), factory)
        receipts_of(sent, -r).write.mode("overwrite").parquet(f"{resent_dir}/round={r}")
    left = still_missing().select(*PAIR, F.greatest("_left", F.lit(0)).cast("bigint").alias("missing_after"))
    if fsutil.exists(spark, resent_dir):
        done = spark.read.parquet(resent_dir).groupBy(*PAIR).agg(
            F.count(F.lit(1)).alias("resent"), F.count_distinct("round").cast("int").alias("rounds")
        )
    else:
        done = spark.createDataFrame([], "topic string, payload_md5 string, resent bigint, rounds int")
    return left.join(done, PAIR, "left").select(
        *PAIR,
        F.coalesce("resent", F.lit(0)).cast("bigint").alias("resent"),
        F.coalesce("rounds", F.lit(0)).cast("int").alias("rounds"),
        "missing_after",
    )


def resend_missing(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Resend the payloads the recorded receipts are missing, up to 5 rounds."""
    root = (root or new_work_dir(spark, "resend")).rstrip("/")
    return resend_until_reconciled(
        spark,
        read_table(spark, tables, "pulled_messages"),
        read_table(spark, tables, "subscriptions"),
        read_table(spark, tables, "relay_receipts"),
        root,
    )
