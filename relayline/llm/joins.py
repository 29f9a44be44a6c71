"""Joins in which one key may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it has more than this part of all rows, so there are fewer keys than this.
FREQUENT_PART = 1000


def with_found(rows: DataFrame, found: DataFrame, keys: list[str], uses: str) -> DataFrame:
    """``rows`` with the columns that ``found`` has for their keys, null where it has none.

    ``found`` has one row for each key, and ``uses`` says how many rows have the key. The frequent keys,
    fewer than 1000 whatever the tables' size, are sent to all tasks, so their rows stay where they
    are. The keys of ``rows`` mustn't be null.
    """
    total = found.agg(F.sum(uses)).first()[0] or 0
    frequent = F.broadcast(found.where(F.col(uses) * FREQUENT_PART > total))
    rare = found.where(F.col(uses) * FREQUENT_PART <= total)
    return rows.join(frequent, keys).unionByName(
        rows.join(frequent.select(keys), keys, "left_anti").join(rare, keys, "left")
    )
