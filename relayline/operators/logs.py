"""Reading the legacy relay's raw log lines: receipt lines and send failures.

Log lines look like ``yy/MM/dd HH:mm:ss LEVEL Logger: message`` in UTC; stack
trace lines have no prefix. Everything is parsed with JVM regular expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayline.functions.timeutil import MICROS_PER_HOUR, parse_utc_text, utc_date, utc_truncate

LOG_TIME_FORMAT = "yy/MM/dd HH:mm:ss"

# A receipt line: log time first, the receipt fields ending the line.
RECEIPT_LINE = (
    r"^(\d{2}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}) .*"
    r"TOPIC_ID: ([^, ]+), Send Confirmed Timestamp: (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}), "
    r"MESSAGE_ID_IN_OUTPUT_TOPIC: (\d+)$"
)

# A failed send: log time, ERROR level, topic without colon or space, upper-case code.
ERROR_LINE = r"^(\d{2}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}) ERROR .*publish failed for topic ([^: ]+): ([A-Z_]+)"

# A receipt time this far after its log line was written in UTC+8, not UTC.
LOCAL_ZONE_SKEW_US = 4 * MICROS_PER_HOUR
LOCAL_ZONE_OFFSET_US = 8 * MICROS_PER_HOUR


def parse_receipt_lines(log: DataFrame) -> DataFrame:
    """One row per complete receipt line: topic, output message id, log time, confirmation time."""
    matched = log.where(F.col("line").rlike(RECEIPT_LINE))
    log_time = parse_utc_text(F.regexp_extract("line", RECEIPT_LINE, 1), LOG_TIME_FORMAT)
    stated = parse_utc_text(F.regexp_extract("line", RECEIPT_LINE, 3), "yyyy-MM-dd HH:mm:ss.SSS")
    parsed = matched.select(
        "host",
        "log_file",
        "line_no",
        F.regexp_extract("line", RECEIPT_LINE, 2).alias("topic"),
        F.regexp_extract("line", RECEIPT_LINE, 4).alias("output_message_id"),
        log_time.alias("log_time"),
        stated.alias("_stated"),
    )
    skew = F.unix_micros("_stated") - F.unix_micros("log_time")
    confirmed = F.when(
        skew >= F.lit(LOCAL_ZONE_SKEW_US),
        F.timestamp_micros(F.unix_micros("_stated") - F.lit(LOCAL_ZONE_OFFSET_US)),
    ).otherwise(F.col("_stated"))
    return parsed.withColumn("confirmed_at", confirmed).drop("_stated")


def publish_errors(log: DataFrame) -> DataFrame:
    """Hourly count of failed sends per host, topic and error code."""
    return (
        log.where(F.col("line").rlike(ERROR_LINE))
        .select(
            "host",
            utc_truncate(parse_utc_text(F.regexp_extract("line", ERROR_LINE, 1), LOG_TIME_FORMAT), MICROS_PER_HOUR).alias(
                "hour_start"
            ),
            F.regexp_extract("line", ERROR_LINE, 2).alias("topic"),
            F.regexp_extract("line", ERROR_LINE, 3).alias("code"),
        )
        .groupBy("host", "hour_start", "topic", "code")
        .agg(F.count(F.lit(1)).alias("errors"))
    )


def log_reconciliation(landed: DataFrame, subscriptions: DataFrame, log: DataFrame) -> DataFrame:
    """Per topic seen in receipt lines and UTC day: expected sends vs distinct logged receipts."""
    lines = parse_receipt_lines(log)
    logged = lines.groupBy("topic", utc_date("confirmed_at").alias("day")).agg(
        F.count_distinct("output_message_id").alias("logged")
    )
    topics = lines.select("topic").distinct()
    routes = subscriptions.where(F.col("relay_topic").isNotNull()).select(
        "subscription", F.col("relay_topic").alias("topic")
    )
    expected = (
        landed.where(F.col("data").isNotNull())
        .select("subscription", "received_at")
        .join(routes, "subscription")
        .join(topics, "topic", "left_semi")
        .groupBy("topic", utc_date("received_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("expected"))
    )
    both = expected.join(logged, ["topic", "day"], "full").select(
        "topic",
        "day",
        F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce("logged", F.lit(0)).cast("bigint").alias("logged"),
    )
    return both.where((F.col("expected") != 0) | (F.col("logged") != 0)).withColumn(
        "difference", F.col("expected") - F.col("logged")
    )
