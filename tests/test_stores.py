"""Merge laws of the keyed stores, and the versioned table swap."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from relayline.operators.stores import MESSAGE_STORE_COLUMNS, merge_messages, merge_receipts
from relayline.schemas import LANDING_SCHEMA, RECEIPT_SCHEMA
from relayline.sinks.versioned import VersionedTable
from tests.compare import spark_rows


def _landed(spark):
    t = datetime(2026, 3, 4, tzinfo=timezone.utc)
    s = "projects/p/subscriptions/s"
    rows = [
        ("m1", "a1", s, t, t, 1, "", None, b"one"),
        ("m1", "a2", s, t, t + timedelta(seconds=5), 2, "", None, b"one"),
        ("m1", "a2", s, t, t + timedelta(seconds=5), 2, "", None, b"one"),
        ("m1", "a0", s, t, t + timedelta(seconds=5), 2, "", None, None),
        ("m2", "b1", s, t, t + timedelta(days=2), None, "", {"k": "v"}, b""),
    ]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_message_merges_are_batch_independent_and_idempotent(spark, work):
    landed = _landed(spark)
    split = F.lit(datetime(2026, 3, 4, 0, 0, 3, tzinfo=timezone.utc))
    early, late = landed.where(F.col("received_at") < split), landed.where(F.col("received_at") >= split)
    once = merge_messages(None, landed).select(*MESSAGE_STORE_COLUMNS)
    two = merge_messages(merge_messages(None, early), late).select(*MESSAGE_STORE_COLUMNS)
    reversed_order = merge_messages(merge_messages(None, late), early).select(*MESSAGE_STORE_COLUMNS)
    again = merge_messages(merge_messages(merge_messages(None, early), late), late).select(*MESSAGE_STORE_COLUMNS)
    base = sorted(spark_rows(once), key=repr)
    for other in (two, reversed_order, again):
        assert sorted(spark_rows(other), key=repr) == base
    m1 = once.where("message_id = 'm1'").first()
    assert m1.last_ack_id == "a2" and m1.deliveries == 3 and m1.delivery_attempt == 2


def test_receipt_merge_keeps_earliest_and_rewrites_text(spark):
    t = datetime(2026, 3, 4, 1, 2, 3, 456789, tzinfo=timezone.utc)
    rows = [
        ("projects/p/topics/out", "9", t + timedelta(seconds=1), "2026-03-04 09:02:04.456", "m", 3),
        ("out", "9", t, None, "m", 5),
        ("out", "9", t, "x", "m", 4),
    ]
    recs = spark.createDataFrame(rows, RECEIPT_SCHEMA)
    merged = merge_receipts(merge_receipts(None, recs.limit(1)), recs).collect()
    assert len(merged) == 1
    r = merged[0]
    assert (r.topic, r.batch_id, r.confirmed_at_text) == ("out", 4, "2026-03-04 01:02:03.456")


def test_versioned_table_swaps_whole_versions(spark, work):
    table = VersionedTable(spark, f"{work}/table")
    assert table.read() is None
    table.commit(spark.range(3))
    first = table.current_path()
    table.commit(spark.range(5))
    assert table.version() == 2 and table.current_path() != first
    assert table.read().count() == 5
    assert spark.read.parquet(first).count() == 3


def test_versioned_table_keeps_what_overlapping_writers_add(spark, work):
    table = VersionedTable(spark, f"{work}/table")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda k: table.append(spark.range(10 * k, 10 * k + 10)), range(4)))
    assert table.version() == 4 and sorted(r.id for r in table.read().collect()) == list(range(40))
    read = table.current_paths()
    table.append(spark.range(40, 50))
    table.commit(table.read(paths=read).coalesce(1), replaces=read)
    assert len(table.current_paths()) == 2 and table.read().count() == 50
    with pytest.raises(RuntimeError, match="Another writer"):
        table.commit(spark.range(1), replaces=read)


def test_delta_store_equals_one_merge_and_survives_compaction(spark, work):
    from relayline.operators.stores import compact_message_store, merge_message_batch, read_message_store

    landed = _landed(spark)
    split = F.lit(datetime(2026, 3, 4, 0, 0, 3, tzinfo=timezone.utc))
    table = VersionedTable(spark, f"{work}/store")
    merge_message_batch(table, landed.where(F.col("received_at") < split))
    merge_message_batch(table, landed.where(F.col("received_at") >= split))
    merge_message_batch(table, landed.where(F.col("received_at") >= split))
    assert len(table.current_paths()) == 3
    once = sorted(spark_rows(merge_messages(None, landed).select(*MESSAGE_STORE_COLUMNS)), key=repr)
    assert sorted(spark_rows(read_message_store(table)), key=repr) == once
    compact_message_store(table)
    assert len(table.current_paths()) == 1
    assert sorted(spark_rows(read_message_store(table)), key=repr) == once
