"""Acknowledgement analytics: latency to first ack, outcomes, dead-lettering, backlog."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayline.functions.timeutil import MICROS_PER_HOUR, utc_date
from relayline.operators.deliveries import MESSAGE_KEY, distinct_deliveries
from relayline.operators.quantiles import exact_quantiles


def successful_acks(acks: DataFrame) -> DataFrame:
    """Ack calls that acknowledged their delivery (action 'ack', result 'ok')."""
    return acks.where((F.col("action") == "ack") & (F.col("result") == "ok"))


def ack_latency(landed: DataFrame, acks: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per subscription: pull-to-first-successful-ack latency statistics and deadline misses."""
    first_ack = successful_acks(acks).groupBy("ack_id").agg(F.min("at").alias("_acked_at"))
    latency_us = F.unix_micros("_acked_at") - F.unix_micros("received_at")
    lat = (
        distinct_deliveries(landed)
        .select("ack_id", "subscription", "received_at")
        .join(first_ack, "ack_id")
        .select("subscription", latency_us.alias("_us"))
        .join(subscriptions.select("subscription", "ack_deadline_s"), "subscription", "left")
    )
    over = F.col("_us") > F.col("ack_deadline_s").cast("bigint") * 1_000_000
    stats = exact_quantiles(
        lat,
        ["subscription"],
        "_us",
        {"_p50": 0.5, "_p99": 0.99},
        extra_aggs=(
            F.count(F.lit(1)).alias("acked"),
            (F.sum("_us") / F.count(F.lit(1)) / F.lit(1e6)).cast("double").alias("mean_latency_s"),
            (F.max("_us") / F.lit(1e6)).cast("double").alias("max_latency_s"),
            F.count_if(over).alias("_over"),
            F.max("ack_deadline_s").alias("_deadline"),
        ),
    )
    return stats.select(
        "subscription",
        "acked",
        "mean_latency_s",
        (F.col("_p50") / F.lit(1e6)).alias("p50_latency_s"),
        (F.col("_p99") / F.lit(1e6)).alias("p99_latency_s"),
        "max_latency_s",
        F.when(F.col("_deadline").isNotNull(), F.col("_over")).cast("bigint").alias("over_deadline"),
    )


def ack_outcomes(acks: DataFrame, landed: DataFrame) -> DataFrame:
    """Daily ack calls per subscription, action and result, with calls for unknown ack ids."""
    landed_ids = landed.select("ack_id").distinct().withColumn("_known", F.lit(True))
    return (
        acks.join(landed_ids, "ack_id", "left")
        .groupBy("subscription", utc_date("at").alias("day"), "action", "result")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_distinct("ack_id").alias("ack_ids"),
            F.count_if(F.col("_known").isNull()).alias("unmatched"),
        )
    )


def dead_lettered(landed: DataFrame, acks: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Messages that reached their subscription's max delivery attempts without a successful ack.

    Returns the message with its last delivery (largest attempt, then smallest
    ack_id): dead_letter_topic, attempts, ack_id, raw data and publish_time.
    The per-message aggregation carries keys only; payload and publish time
    of the chosen deliveries are fetched afterwards with a join on ack_id, so
    payload bytes never go through the aggregation's shuffle.
    """
    policies = subscriptions.where(
        F.col("max_delivery_attempts").isNotNull() & F.col("dead_letter_topic").isNotNull()
    ).select("subscription", F.col("max_delivery_attempts").alias("_max"), "dead_letter_topic")
    acked = successful_acks(acks).select("ack_id").distinct().withColumn("_ok", F.lit(True))
    rows = landed.select(*MESSAGE_KEY, "ack_id", "delivery_attempt").join(policies, "subscription").join(
        acked, "ack_id", "left"
    )
    # Largest attempt first (deliveries without an attempt number last), then smallest ack_id.
    last = F.min_by(
        "ack_id", F.struct(F.col("delivery_attempt").isNull(), -F.col("delivery_attempt"), F.col("ack_id"))
    )
    per_message = rows.groupBy(*MESSAGE_KEY, "dead_letter_topic", "_max").agg(
        F.max("delivery_attempt").alias("attempts"),
        last.alias("ack_id"),
        F.max(F.when((F.col("delivery_attempt") <= F.col("_max")) & F.col("_ok"), F.lit(1)).otherwise(0)).alias(
            "_acked"
        ),
    )
    chosen = per_message.where((F.col("attempts") >= F.col("_max")) & (F.col("_acked") == 0)).select(
        *MESSAGE_KEY, "dead_letter_topic", "attempts", "ack_id"
    )
    picked = landed.select("ack_id", "data", "publish_time").join(chosen, "ack_id")
    # copies of a repeated landing share the ack_id; keep one per chosen delivery
    return picked.dropDuplicates(["ack_id"]).select(
        *MESSAGE_KEY, "dead_letter_topic", "attempts", "ack_id", "data", "publish_time"
    )


def hourly_backlog(
    landed: DataFrame,
    acks: DataFrame,
    first_cut: datetime,
    cuts: int,
) -> DataFrame:
    """Per subscription and hourly cut time: unacknowledged published messages and the oldest one.

    A message is in backlog at t when it was published at or before t and had
    no successful ack by t. Each message maps to the range of cut indexes
    [a, b] it is in backlog for; messages are pre-aggregated per (subscription,
    a, b), so the intermediate size depends on the number of cut times, not on
    the number of messages, before the ranges are expanded to cut times.
    """
    t0 = int(first_cut.replace(tzinfo=first_cut.tzinfo or timezone.utc).timestamp() * 1_000_000)
    last = cuts - 1
    acked_at = successful_acks(acks).groupBy("ack_id").agg(F.min("at").alias("_at"))
    messages = (
        landed.select("ack_id", *MESSAGE_KEY, "publish_time")
        .join(acked_at, "ack_id", "left")
        .groupBy(*MESSAGE_KEY)
        .agg(F.min("publish_time").alias("_published"), F.min("_at").alias("_acked"))
    )
    pub_us = F.unix_micros("_published") - F.lit(t0)
    ack_us = F.unix_micros("_acked") - F.lit(t0)
    first_in = F.greatest(-F.floor(-pub_us / F.lit(MICROS_PER_HOUR)), F.lit(0)).cast("int")
    last_in = F.least(
        F.coalesce(-F.floor(-ack_us / F.lit(MICROS_PER_HOUR)) - 1, F.lit(last)), F.lit(last)
    ).cast("int")
    ranges = (
        messages.select("subscription", "_published", first_in.alias("_a"), last_in.alias("_b"))
        .where(F.col("_a") <= F.col("_b"))
        .groupBy("subscription", "_a", "_b")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_published").alias("_oldest"))
    )
    per_cut = (
        ranges.select("subscription", "_n", "_oldest", F.explode(F.sequence("_a", "_b")).alias("_k"))
        .groupBy("subscription", "_k")
        .agg(F.sum("_n").alias("_backlog"), F.min("_oldest").alias("oldest_publish_time"))
    )
    grid = (
        landed.select("subscription")
        .distinct()
        .select("subscription", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("_k"))
    )
    cut_time = F.timestamp_micros(F.lit(t0) + F.col("_k").cast("bigint") * F.lit(MICROS_PER_HOUR))
    return (
        grid.join(per_cut, ["subscription", "_k"], "left")
        .select(
            "subscription",
            cut_time.alias("cut_time"),
            F.coalesce(F.col("_backlog"), F.lit(0)).cast("bigint").alias("backlog"),
            "oldest_publish_time",
        )
        .withColumn(
            "oldest_age_s",
            F.floor(
                (F.unix_micros("cut_time") - F.unix_micros("oldest_publish_time")) / F.lit(1_000_000)
            ).cast("bigint"),
        )
    )


def deadline_extensions(acks: DataFrame) -> DataFrame:
    """Per subscription and UTC day of the extension calls: deliveries whose ack deadline
    was extended (successful modack), how often, the largest new deadline, and how
    many of them were afterwards acknowledged or answered after their deadline."""
    calls = acks.where(F.col("result") == "ok")
    extensions = calls.where(F.col("action") == "modack").groupBy("subscription", "ack_id").agg(
        F.count(F.lit(1)).alias("_calls"),
        F.max("at").alias("_last"),
        F.min("at").alias("_first"),
        F.max("deadline_s").alias("_deadline"),
    )
    outcomes = acks.where(F.col("action") == "ack").groupBy("ack_id").agg(
        F.max(F.when(F.col("result") == "ok", F.col("at"))).alias("_acked"),
        F.count_if(F.col("result") == "expired").alias("_expired"),
    )
    return (
        extensions.join(outcomes, "ack_id", "left")
        .groupBy("subscription", utc_date("_first").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("extended"),
            F.sum("_calls").cast("bigint").alias("modacks"),
            F.max("_deadline").alias("max_deadline_s"),
            F.count_if(F.col("_acked") > F.col("_last")).alias("acked_after"),
            F.count_if(F.col("_expired") > 0).alias("expired_after"),
        )
    )
