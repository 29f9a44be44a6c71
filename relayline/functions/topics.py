"""Topic and subscription names.

Full paths look like ``projects/<project>/topics/<id>`` and
``projects/<project>/subscriptions/<id>``; receipts carry the short topic id.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def topic_path(project, topic_id) -> Column:
    """``projects/<project>/topics/<topic_id>``; null when either part is null."""
    return F.concat(F.lit("projects/"), _col(project), F.lit("/topics/"), _col(topic_id))


def short_topic_id(topic) -> Column:
    """The short id of a topic given either as a short id or as a full path."""
    return F.regexp_replace(_col(topic), "^projects/[^/]*/topics/", "")


def subscription_id(subscription) -> Column:
    """Text after the final '/' of a subscription path."""
    return F.substring_index(_col(subscription), "/", -1)
