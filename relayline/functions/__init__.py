"""Column expressions shared by the operators: UTF-8 repair, topic names, UTC time."""

from relayline.functions.topics import short_topic_id, subscription_id, topic_path
from relayline.functions.timeutil import (
    parse_utc_text,
    utc_date,
    utc_text,
    utc_truncate,
    seconds_between,
)
from relayline.functions.utf8 import (
    decode_utf8,
    encode_utf8,
    is_well_formed_utf8,
    repair_utf8,
    well_formed_prefix_length,
)

__all__ = [
    "decode_utf8",
    "encode_utf8",
    "is_well_formed_utf8",
    "parse_utc_text",
    "repair_utf8",
    "seconds_between",
    "short_topic_id",
    "subscription_id",
    "topic_path",
    "utc_date",
    "utc_text",
    "utc_truncate",
    "well_formed_prefix_length",
]
