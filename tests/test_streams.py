"""Stream monitors over several micro-batches of made-up landed rows."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from relayline.operators.sessions import merge_buckets
from relayline.plans import streams
from relayline.schemas import LANDING_SCHEMA
from relayline.sources.landing import landing_stream
from relayline.sources.tables import read_table
from relayline.streaming import monitors as M
from relayline.streaming.relay import drain
from tests.compare import spark_rows

T0 = datetime(2026, 3, 3, 10, 0, tzinfo=timezone.utc)
SUB = "projects/demo/subscriptions/in"


def _row(msg, ack, minutes, key="k", data=b"x", received_minutes=None):
    pub = T0 + timedelta(minutes=minutes)
    rec = T0 + timedelta(minutes=received_minutes if received_minutes is not None else minutes)
    return (msg, ack, SUB, pub, rec, None, key, None, data)


# Three landing files, one micro-batch each: redeliveries of earlier messages land
# in later files, and m5 arrives late, bridging the two sessions of key k.
FILES = [
    [_row("m1", "a1", 0), _row("m2", "a2", 0.5), _row("m3", "a3", 50, data=b"")],
    [_row("m1", "a1b", 0, received_minutes=60), _row("m4", "a4", 51, key="j"), _row("m1", "a1", 0)],
    [_row("m5", "a5", 25, received_minutes=120), _row("m6", "a6", 200, key="", data=None)],
]


def _land(spark, work):
    landing = f"{work}/landing"
    for rows in FILES:
        spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    return landing


def _stream(spark, landing):
    return landing_stream(spark, landing, max_files_per_trigger=1)


def test_batch_stats_and_dispatch_cover_every_row_once(spark, work):
    landing = _land(spark, work)
    drain(M.start_dispatch(_stream(spark, landing), M.record_batch_stats(f"{work}/stats"), f"{work}/c1", None))
    stats = M.read_batch_folders(spark, f"{work}/stats", M.BATCH_STATS_SCHEMA).orderBy("batch_id").collect()
    assert [r.batch_id for r in stats] == [0, 1, 2]
    assert sum(r.n for r in stats) == sum(len(f) for f in FILES)
    assert sum(r.n_empty_payloads for r in stats) == 1 and not any(r.is_empty for r in stats)
    drain(M.start_dispatch(_stream(spark, landing), M.record_batch_rows(f"{work}/rows", "ack_id"), f"{work}/c2", None))
    rows = spark.read.parquet(f"{work}/rows").collect()
    assert len(rows) == sum(len(f) for f in FILES)
    assert sorted({r.batch_id for r in rows}) == [0, 1, 2]


def test_window_counts_follow_late_redeliveries(spark, work):
    landing = _land(spark, work)
    drain(M.start_window_counts(_stream(spark, landing), f"{work}/u", f"{work}/n", f"{work}/c"))
    got = {
        (r.window_start.minute + 60 * (r.window_start.hour - 10), r.messages, r.deliveries)
        for r in M.window_counts(M.read_batch_folders(spark, f"{work}/n", M.WINDOW_COUNT_SCHEMA)).collect()
    }
    assert got == {(0, 2, 3), (50, 1, 1), (51, 1, 1), (25, 1, 1), (200, 1, 1)}


def test_sessions_merge_when_a_late_message_bridges_them(spark, work):
    landing = _land(spark, work)
    keyed = _stream(spark, landing).where(F.col("ordering_key") != "").select(
        "subscription", "ordering_key", "message_id", "publish_time"
    )
    gap = 30 * 60 * 1_000_000
    keys = ["subscription", "ordering_key"]
    drain(M.start_session_buckets(keyed, f"{work}/m", f"{work}/b", f"{work}/c", keys=keys, gap_us=gap))
    buckets = M.combined_buckets(spark.read.parquet(f"{work}/b"), keys)
    got = sorted(
        (r.ordering_key, r.session_start.replace(tzinfo=None), r.session_end.replace(tzinfo=None), r.messages)
        for r in merge_buckets(buckets, keys, gap).collect()
    )
    t = lambda m: (T0 + timedelta(minutes=m)).replace(tzinfo=None)
    assert got == [("j", t(51), t(81), 1), ("k", t(0), t(80), 4)]


def test_results_do_not_depend_on_how_late_rows_land(spark, work, data_dir):
    """Four files in random order, one for each batch, give what a single batch gives."""
    whole = f"{data_dir}/sf0.01"
    landed = read_table(spark, whole, "pulled_messages")
    landed.repartition(4, F.rand(5)).write.parquet(f"{work}/pulled_messages.parquet")
    for job in (streams.windowed_counts, streams.ordering_key_sessions):
        together, apart = job(spark, whole), job(spark, work, max_files_per_trigger=1)
        assert sorted(spark_rows(apart), key=repr) == sorted(spark_rows(together), key=repr)
    kept = streams.deduplicated_stream(spark, work, max_files_per_trigger=1)
    messages = landed.select("subscription", "message_id").distinct()
    assert kept.count() == messages.count() == kept.select("subscription", "message_id").distinct().count()
    assert kept.join(landed, ["ack_id", "message_id", "data"], "left_anti").where("data is not null").isEmpty()
