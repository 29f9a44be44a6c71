"""Ordering-key checks: messages first received out of publish order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayline.operators.ordered import with_previous


def keyed_messages(landed: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Messages of ordering-enabled subscriptions that carry an ordering key."""
    ordered_subs = subscriptions.where(F.col("ordering_enabled")).select("subscription")
    return (
        landed.where(F.col("ordering_key") != "")
        .join(ordered_subs, "subscription", "left_semi")
        .groupBy("subscription", "ordering_key", "message_id")
        .agg(F.min("publish_time").alias("publish_time"), F.min("received_at").alias("first_received"))
    )


def order_violations(landed: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per (subscription, ordering key) with violations: messages and messages published
    earlier than the message received just before them."""
    msgs = keyed_messages(landed, subscriptions)
    prev = with_previous(
        msgs, ["subscription", "ordering_key"], ["first_received", "message_id"], ["publish_time"]
    )
    return (
        prev.groupBy("subscription", "ordering_key")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("publish_time") < F.col("prev_publish_time")).alias("violations"),
        )
        .where(F.col("violations") > 0)
    )
