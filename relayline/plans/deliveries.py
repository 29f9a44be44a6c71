"""Delivery and acknowledgement analytics over the landing and ack tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from relayline.operators import acks as A
from relayline.operators import config as C
from relayline.operators import deliveries as D
from relayline.operators import ordering as O
from relayline.sources.tables import read_table

LANDING = "pulled_messages"


def _landed(spark, tables):
    return read_table(spark, tables, LANDING)


def unacknowledged(spark: SparkSession, tables: str) -> DataFrame:
    """Deliveries never acknowledged successfully, and whether a later delivery arrived."""
    return D.unacked_deliveries(_landed(spark, tables), read_table(spark, tables, "ack_events"))


def ack_latency_by_subscription(spark: SparkSession, tables: str) -> DataFrame:
    """Pull-to-ack latency percentiles and deadline misses per subscription."""
    return A.ack_latency(
        _landed(spark, tables), read_table(spark, tables, "ack_events"), read_table(spark, tables, "subscriptions")
    )


def ack_outcomes_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Daily ack calls per subscription, action and result, with unknown ack ids."""
    return A.ack_outcomes(read_table(spark, tables, "ack_events"), _landed(spark, tables))


BACKLOG_FIRST_CUT = datetime(2026, 3, 2, 1, 0, tzinfo=timezone.utc)
BACKLOG_CUTS = 168


def hourly_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Unacknowledged published messages per subscription at each hour of the traffic week."""
    return A.hourly_backlog(
        _landed(spark, tables), read_table(spark, tables, "ack_events"), BACKLOG_FIRST_CUT, BACKLOG_CUTS
    )


def first_delivery_per_message(spark: SparkSession, tables: str) -> DataFrame:
    """One row per message with its first delivery and delivery counts."""
    return D.first_deliveries(_landed(spark, tables))


def redelivery_by_subscription(spark: SparkSession, tables: str) -> DataFrame:
    """Redeliveries and attempts reached per subscription."""
    return D.redelivery_report(_landed(spark, tables))


def orphan_subscriptions(spark: SparkSession, tables: str) -> DataFrame:
    """Landed traffic of subscriptions the configuration does not know."""
    return D.orphan_messages(_landed(spark, tables), read_table(spark, tables, "subscriptions"))


def late_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Deliveries pulled more than 10 minutes after publish, per subscription and day."""
    return D.late_deliveries_by_day(_landed(spark, tables))


def hottest_ordering_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Top 20 ordering keys by deliveries."""
    return D.hot_ordering_keys(_landed(spark, tables), 20)


def repeated_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Identical payloads carried by different messages."""
    return D.payload_repeats(_landed(spark, tables))


def payload_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Payload size statistics per subscription."""
    return D.payload_size_profile(_landed(spark, tables))


def content_types(spark: SparkSession, tables: str) -> DataFrame:
    """Deliveries per subscription and declared content type, with empty and invalid payloads."""
    return D.content_type_mix(_landed(spark, tables))


def attribute_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Which attribute keys occur and how varied their values are."""
    return D.attribute_key_profile(_landed(spark, tables))


def delivery_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Sketched publish-to-pull lag percentiles per subscription and hour."""
    return D.delivery_lag_percentiles(_landed(spark, tables))


def distinct_messages_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct messages per subscription and arrival hour."""
    return D.distinct_messages_per_hour(_landed(spark, tables))


def out_of_order_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Ordering keys with messages first received out of publish order."""
    return O.order_violations(_landed(spark, tables), read_table(spark, tables, "subscriptions"))


def configuration_check(spark: SparkSession, tables: str) -> DataFrame:
    """Problems in the relay configuration."""
    return C.configuration_problems(read_table(spark, tables, "subscriptions"), read_table(spark, tables, "topics"))


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Rows landed more than once by a repeated landing write."""
    return D.exact_duplicates(_landed(spark, tables))


def deadline_extensions(spark: SparkSession, tables: str) -> DataFrame:
    """Deliveries whose ack deadline was extended, per subscription and day, and how they ended."""
    return A.deadline_extensions(read_table(spark, tables, "ack_events"))
