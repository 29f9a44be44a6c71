"""Sending from executors: receipts, failures, bounded overlap, and the relay stream."""

import hashlib
import json
import os
from datetime import datetime, timezone

import pytest
from pyspark import cloudpickle
from relayline.plans.relay import relay_in_order
from relayline.sinks.publish import receipts_of, send_messages
from relayline.sinks.publisher import FilePublisherFactory, read_published
from relayline.workspace import local_path
from tests import publishers

cloudpickle.register_pickle_by_value(publishers)

TOPIC = "projects/demo/topics/out"


def _messages(spark, payloads, partitions=3):
    rows = [(TOPIC, p, f"a{i}", hashlib.md5(p).hexdigest()) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "topic string, data binary, ack_id string, payload_md5 string").repartition(
        partitions
    )


def test_sequential_sends_give_one_receipt_each(spark, work):
    payloads = [f"m{i}".encode() for i in range(50)] + [b"", b"\xef\xbb\xbfbom"]
    start = datetime.now(timezone.utc).replace(tzinfo=None)
    sent = send_messages(_messages(spark, payloads), FilePublisherFactory(f"{work}/topic"))
    receipts_of(sent, 7, "ack_id").write.parquet(f"{work}/receipts")
    end = datetime.now(timezone.utc).replace(tzinfo=None)
    rec = spark.read.parquet(f"{work}/receipts").collect()
    assert len(rec) == len(payloads)
    assert len({r.output_message_id for r in rec}) == len(payloads)
    assert all(r.topic == "out" and r.batch_id == 7 for r in rec)
    assert all(start <= r.confirmed_at <= end for r in rec)
    assert all(r.confirmed_at_text == r.confirmed_at.strftime("%Y-%m-%d %H:%M:%S.") + f"{r.confirmed_at.microsecond // 1000:03d}" for r in rec)
    got = sorted(bytes(r.data) for r in read_published(spark, f"{work}/topic").collect())
    assert got == sorted(payloads)


@pytest.mark.parametrize("mode", ["sequential", "overlapped"])
def test_failed_send_fails_the_job_and_closes_clients(spark, work, mode):
    payloads = [f"m{i}".encode() for i in range(40)]
    bad = hashlib.md5(b"m13").hexdigest()
    factory = publishers.RecordingFactory(local_path(work), reject_md5=bad, fail_on_confirm=(mode == "overlapped"),
                                          confirm_delay_s=0.01 if mode == "overlapped" else 0.0)
    sent = send_messages(_messages(spark, payloads), factory, mode=mode, max_in_flight=4)
    with pytest.raises(Exception):
        receipts_of(sent, 0, "ack_id").write.parquet(f"{work}/receipts")
    logs = publishers.client_logs(local_path(work))
    assert logs and all(log["closed"] for log in logs)
    received = [bytes(r.data) for r in read_published(spark, f"{work}/topic").collect()]
    assert b"m13" not in received


def test_overlapped_sends_stay_within_the_window(spark, work):
    payloads = [f"m{i}".encode() for i in range(60)]
    factory = publishers.RecordingFactory(local_path(work), confirm_delay_s=0.02)
    sent = send_messages(_messages(spark, payloads, partitions=2), factory, mode="overlapped", max_in_flight=5)
    receipts_of(sent, 0, "ack_id").write.parquet(f"{work}/receipts")
    assert spark.read.parquet(f"{work}/receipts").count() == 60
    logs = publishers.client_logs(local_path(work))
    assert max(log["most_outstanding"] for log in logs) <= 5
    assert max(log["most_outstanding"] for log in logs) > 1


def _landing_rows():
    # Made-up deliveries covering the odd cases the relay must handle.
    t = datetime(2026, 3, 3, 12, 0, tzinfo=timezone.utc)
    sub_in = "projects/demo/subscriptions/in"
    rows = [
        ("1", "ack-1", sub_in, t, t, None, "", {"content_type": "text/plain"}, b"hello"),
        ("2", "ack-2", sub_in, t, t, None, "", None, b"bad \xff byte"),
        ("3", "ack-3", sub_in, t, t, None, "", {}, b""),
        ("4", "ack-4", sub_in, t, t, None, "", None, None),
        ("5", "ack-5", "projects/demo/subscriptions/unknown", t, t, None, "", None, b"x"),
        ("6", "ack-6", "projects/demo/subscriptions/quiet", t, t, None, "", None, b"y"),
        ("7", "ack-7", sub_in, t, t, None, "k", None, b"\xef\xbb\xbf\x00\r\n"),
        ("7", "ack-7", sub_in, t, t, None, "k", None, b"\xef\xbb\xbf\x00\r\n"),
    ]
    subs = [
        (sub_in, "demo", "projects/demo/topics/in", 10, None, None, False, "out"),
        ("projects/demo/subscriptions/quiet", "demo", "projects/demo/topics/in", 10, None, None, False, None),
    ]
    return rows, subs


def test_a_store_without_appends_confirms_stored_messages(spark, work, monkeypatch):
    from relayline.sinks import lines
    from relayline.sinks.publisher import FilePublisher

    monkeypatch.setattr(lines, "grows_in_place", lambda folder: False)
    folder = local_path(work)
    os.makedirs(folder)
    client = FilePublisher(f"file://{folder}")
    first, second = (client.publish(TOPIC, data, ack_id=name) for data, name in ((b"one", "a"), (b"two", None)))
    assert not os.listdir(folder) and not first.done()
    assert first.result(timeout=1) != second.result(timeout=1)
    assert len(os.listdir(folder)) == 1
    client.publish(TOPIC, b"three")
    client.close()
    received = {bytes(r.data): r.notes for r in read_published(spark, folder).collect()}
    assert received == {b"one": {"ack_id": "a"}, b"two": {"ack_id": None}, b"three": None}


def test_a_folder_that_tasks_cannot_write_to_fails_before_sending():
    with pytest.raises(ValueError, match="can't write"):
        FilePublisherFactory("unknown-store://bucket/topic")


def test_ordering_keys_are_received_in_publish_order(spark, work, data_dir):
    sent = relay_in_order(spark, f"{data_dir}/sf0.01", work)
    folder = local_path(f"{work}/topic")
    places = {r.output_message_id: (r.subscription, r.ordering_key, r.position) for r in spark.read.parquet(f"{work}/receipts").collect()}
    assert len(places) == sent.count()
    seen = {}
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as lines:
            for line in map(json.loads, lines):
                subscription, key, position = places[line["message_id"]]
                assert line["notes"] == {"ordering_key": key}
                if key:
                    assert seen.setdefault((subscription, key), (name, 0)) == (name, position - 1)
                    seen[subscription, key] = (name, position)
    assert max(position for _, position in seen.values()) > 10
