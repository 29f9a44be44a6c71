"""One typed table for each JSON feed, whose columns follow the payloads.

A load takes messages that are not in the store yet and adds them to their subscription's table. Columns are
the top-level names of the payloads' objects, and a column's type is the narrowest that holds all of its
values. So a load may bring new columns, which are null in earlier rows, or change a column's type. Only then are
the subscription's earlier rows written again, from the values' original text, so the result doesn't depend on how
messages were split into loads.

The root holds three sorts of folders, and a load publishes all of its own in one step:

* ``messages-<load>``: each message's values by name or, for payloads that are not JSON objects, its bytes
* ``fields-<load>``: how many values of each kind every field got
* ``feed-<subscription>@<load>``: rows of one subscription's table

Names that differ only in case are different columns, so tables are written and read in a session of their
own that tells them apart. A table's column names are held by the Spark driver, as for any schema.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructType

from relayline.operators.json_payloads import MEMBERS, with_members
from relayline.sinks.versioned import VersionedTable

MESSAGES = f"row_id long, members {MEMBERS}, data binary, subscription string, loaded boolean"
FIELDS = "subscription string, field string, kind string, count long"
#: Tables that are written at the same time.
WRITERS = 8


def column_types(counts: DataFrame) -> DataFrame:
    """subscription, field, type and filled (values other than null) from counts by kind of value."""

    def only(*kinds: str) -> Column:
        return F.bool_and(F.col("kind").isin("null", *kinds))

    filled = F.sum(F.when(F.col("kind") != "null", F.col("count")).otherwise(0))
    kind = (
        F.when(only(), "string").when(only("boolean"), "boolean").when(only("bigint"), "bigint")
        .when(only("bigint", "double"), "double").otherwise("string")
    )
    return counts.groupBy("subscription", "field").agg(kind.alias("type"), filled.alias("filled"))


class FeedTables(VersionedTable):
    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._exact = spark.newSession()
        self._exact.conf.set("spark.sql.caseSensitive", "true")

    def _read(self, session: SparkSession, folders: list[str], schema: str | StructType) -> DataFrame:
        if not folders:
            return session.createDataFrame([], schema)
        frames = [session.read.schema(schema).parquet(f"{self.root}/{folder}") for folder in folders]
        whole = frames[0]
        for frame in frames[1:]:
            whole = whole.unionAll(frame)
        return whole

    def _folders(self, prefix: str) -> list[str]:
        return [folder for folder in self._current()[1] if folder.startswith(prefix)]

    def columns(self) -> DataFrame:
        """Every column of every table: subscription, field, type and filled."""
        return column_types(self._read(self.spark, self._folders("fields-"), FIELDS))

    def quarantined(self) -> DataFrame:
        """Messages whose payload is not a JSON object, with their bytes."""
        found = self._read(self.spark, self._folders("messages-"), MESSAGES).where("not loaded")
        return found.select("row_id", "subscription", "data")

    def table(self, subscription: str, key: str | None = None) -> DataFrame:
        """A subscription's messages, with one column for each field and, named ``key``, the message's row_id."""
        columns = self.columns().where(F.col("subscription") == subscription).orderBy("field").collect()
        record = StructType()
        for column in columns:
            record.add(column["field"], DataType.fromDDL(column["type"]))
        schema = StructType().add("row_id", LongType())
        rows = self._read(self._exact, self._folders(_prefix(subscription)), schema.add("record", record) if columns else schema)
        return rows.select(*([F.col("row_id").alias(key)] if key else []), *(["record.*"] if columns else []))

    def load(self, messages: DataFrame) -> None:
        """Add messages (row_id, subscription, data), except those that an earlier load has brought.

        Rows with the same row_id are copies. Fails without any effect if another load has finished meanwhile.
        """
        known, name = self._current()[1], uuid.uuid4().hex
        earlier = [folder for folder in known if folder.startswith("messages-")]
        arrived, counted = f"messages-{name}", f"fields-{name}"

        rows = messages.select("row_id", "subscription", "data").dropDuplicates(["row_id"])
        if earlier:
            rows = rows.join(self._read(self.spark, earlier, MESSAGES).select("row_id"), "row_id", "left_anti")
        # Few files for a small feed, many tasks for a large one.
        parsed = with_members(rows.hint("rebalance", "subscription"))
        loaded = F.col("members").isNotNull()
        parsed.select(
            "row_id", "members", F.when(~loaded, F.col("data")).alias("data"), "subscription", loaded.alias("loaded")
        ).write.partitionBy("subscription", "loaded").parquet(f"{self.root}/{arrived}")

        new = self._read(self.spark, [arrived], MESSAGES).where("loaded")
        values = new.select("subscription", F.explode("members").alias("field", "value"))
        counts = values.groupBy("subscription", "field", F.col("value.kind").alias("kind")).count()
        counts.write.parquet(f"{self.root}/{counted}")

        feeds = [row["subscription"] for row in new.select("subscription").distinct().collect()]
        before = self._filled([folder for folder in known if folder.startswith("fields-")], feeds)
        after = self._filled([folder for folder in known if folder.startswith("fields-")] + [counted], feeds)

        def write(feed: str) -> tuple[str, list[str]]:
            changed = any(after[feed][field] != kind for field, kind in before[feed].items())
            folder = f"{_prefix(feed)}{name}"
            source = self._read(self._exact, [*earlier, arrived] if changed else [arrived], MESSAGES)
            fields = [
                F.col("members")[field]["text"].cast(kind).alias(field) for field, kind in sorted(after[feed].items())
            ]
            source.where(F.col("loaded") & (F.col("subscription") == feed)).select(
                "row_id", *([F.struct(*fields).alias("record")] if fields else [])
            ).write.parquet(f"{self.root}/{folder}")
            return folder, [old for old in known if changed and old.startswith(_prefix(feed))]

        with ThreadPoolExecutor(WRITERS) as pool:
            written = list(pool.map(write, feeds))
        replaced = {old for _, olds in written for old in olds}

        def change(folders: list[str]) -> list[str]:
            if folders != known:
                raise RuntimeError(f"Another load into {self.root} has finished meanwhile; load these messages again")
            return [f for f in folders if f not in replaced] + [arrived, counted, *(folder for folder, _ in written)]

        self._publish(change)

    def _filled(self, folders: list[str], feeds: list[str]) -> dict[str, dict[str, str]]:
        """Types of the columns that have values, by subscription. Files leave out the others, whose type is still open."""
        types: dict[str, dict[str, str]] = {feed: {} for feed in feeds}
        for row in column_types(self._read(self.spark, folders, FIELDS)).where("filled > 0").collect():
            if row["subscription"] in types:
                types[row["subscription"]][row["field"]] = row["type"]
        return types


def _prefix(subscription: str) -> str:
    # Quoted names have no @, so no feed's folders start like another's.
    return f"feed-{quote(subscription, safe='')}@"
