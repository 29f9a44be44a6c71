"""Checks of the relay configuration (subscriptions against topics)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def configuration_problems(subscriptions: DataFrame, topics: DataFrame) -> DataFrame:
    """One row per (subscription, problem) found in the relay configuration."""
    by_path = topics.select(F.col("topic").alias("_path"), F.col("role").alias("_path_role"))
    by_id = topics.select(
        F.col("project").alias("_project"), F.col("topic_id").alias("_tid"), F.col("role").alias("_id_role")
    )
    subs = subscriptions.select(
        "subscription", "project", "topic", "relay_topic", "dead_letter_topic", "max_delivery_attempts"
    )
    source = subs.join(by_path, subs["topic"] == by_path["_path"], "left").select(
        "subscription", F.when(F.col("_path").isNull(), F.lit("unknown_source_topic")).alias("problem")
    )
    relay = (
        subs.where(F.col("relay_topic").isNotNull())
        .join(by_id, (F.col("project") == F.col("_project")) & (F.col("relay_topic") == F.col("_tid")), "left")
        .groupBy("subscription")
        .agg(F.count("_tid").alias("_matches"), F.count_if(F.col("_id_role") == "output").alias("_outputs"))
        .select(
            "subscription",
            F.when(F.col("_matches") == 0, F.lit("unknown_relay_topic"))
            .when(F.col("_outputs") < F.col("_matches"), F.lit("relay_topic_not_output"))
            .alias("problem"),
        )
    )
    dead = (
        subs.where(F.col("dead_letter_topic").isNotNull())
        .join(by_path, F.col("dead_letter_topic") == F.col("_path"), "left")
        .select(
            "subscription",
            F.when(F.col("_path").isNull(), F.lit("unknown_dead_letter_topic"))
            .when(F.col("_path_role") != "dead_letter", F.lit("dead_letter_role"))
            .alias("problem"),
        )
    )
    half = subs.select(
        "subscription",
        F.when(
            F.col("max_delivery_attempts").isNull() != F.col("dead_letter_topic").isNull(),
            F.lit("half_dead_letter_policy"),
        ).alias("problem"),
    )
    return source.unionByName(relay).unionByName(dead).unionByName(half).where(F.col("problem").isNotNull()).distinct()
