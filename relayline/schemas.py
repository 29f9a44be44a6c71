"""Declared schemas of the tables the relay reads and writes.

Streams are always read with one of these; nothing is inferred.
"""

from pyspark.sql import types as T

# One landed delivery, as the landing job writes it.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("ack_id", T.StringType()),
        T.StructField("subscription", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("delivery_attempt", T.IntegerType()),
        T.StructField("ordering_key", T.StringType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("data", T.BinaryType()),
    ]
)

LANDING_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]

# One confirmed send.
RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("output_message_id", T.StringType()),
        T.StructField("confirmed_at", T.TimestampType()),
        T.StructField("confirmed_at_text", T.StringType()),
        T.StructField("payload_md5", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

RECEIPT_COLUMNS = [f.name for f in RECEIPT_SCHEMA.fields]
