"""Sending messages from executor tasks and recording what was confirmed.

Three ways to send a partition, all with one client per task that is closed
when the task ends or fails:

* ``sequential`` - each message is confirmed before the next is sent, so a
  partition's messages reach the topic in partition order;
* ``overlapped`` - up to ``max_in_flight`` messages are outstanding; the task
  waits for every confirmation before it ends, and a failed confirmation fails
  the task after the remaining sends have settled;
* :class:`PublishEachRow` - a ``ForeachWriter`` for ``writeStream.foreach``
  that sends and confirms row by row.

:func:`send_messages` returns a lazy DataFrame of receipts. Writing it is the
one action that sends, so a caller must run exactly one action on it; the
confirmation time is the sending task's clock at confirmation.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relayline.deploy import ship_package
from relayline.functions.timeutil import utc_text
from relayline.functions.topics import short_topic_id
from relayline.sinks.publisher import PublisherFactory

DEFAULT_CONFIRM_TIMEOUT_S = 60.0


def _now_micros() -> int:
    return time.time_ns() // 1000


def _receipt_batch(rb: pa.RecordBatch, keep: list[int], ids: list, times: list) -> pa.RecordBatch:
    taken = rb.take(pa.array(keep, type=pa.int64())) if len(keep) != rb.num_rows else rb
    cols = list(taken.columns) + [
        pa.array(ids, type=pa.string()),
        pa.array(times, type=pa.timestamp("us", tz="UTC")),
    ]
    names = list(taken.schema.names) + ["output_message_id", "confirmed_at"]
    return pa.RecordBatch.from_arrays(cols, names=names)


def _notes(rb: pa.RecordBatch, along: list[str]) -> list[dict]:
    """What is handed to the client beside each message of a batch."""
    return rb.select(along).to_pylist() if along else [{}] * rb.num_rows


def _send_sequential(batches, factory, timeout_s, along=()) -> Iterator[pa.RecordBatch]:
    client = factory()
    try:
        for rb in batches:
            topics = rb.column("topic").to_pylist()
            payloads = rb.column("data").to_pylist()
            ids, times = [], []
            for topic, data, notes in zip(topics, payloads, _notes(rb, along)):
                ids.append(client.publish(topic, data, **notes).result(timeout=timeout_s))
                times.append(_now_micros())
            yield _receipt_batch(rb, list(range(rb.num_rows)), ids, times)
    finally:
        client.close()


def _send_overlapped(batches, factory, timeout_s, max_in_flight, along=()) -> Iterator[pa.RecordBatch]:
    client = factory()
    in_flight: deque = deque()  # (batch number, row number, future, time it was confirmed), oldest first
    held: dict[int, pa.RecordBatch] = {}
    unsettled: dict[int, int] = {}
    confirmed: dict[int, tuple[list, list, list]] = {}
    errors: list[Exception] = []

    def settle_oldest() -> None:
        b, r, fut, confirmed_at = in_flight.popleft()
        unsettled[b] -= 1
        try:
            message_id = fut.result(timeout=timeout_s)
        except Exception as exc:  # remembered; the other sends still settle
            errors.append(exc)
            return
        keep, ids, times = confirmed.setdefault(b, ([], [], []))
        keep.append(r)
        ids.append(message_id)
        times.append(confirmed_at[0] if confirmed_at else _now_micros())

    def send(b: int, r: int, topic: str, data: bytes, notes: dict) -> None:
        confirmed_at: list[int] = []
        try:
            future = client.publish(topic, data, **notes)
        except Exception as exc:  # as if the send had failed later
            errors.append(exc)
            return
        future.add_done_callback(lambda _: confirmed_at.append(_now_micros()))
        in_flight.append((b, r, future, confirmed_at))

    def finished() -> Iterator[pa.RecordBatch]:
        for b in [b for b in held if unsettled[b] == 0]:
            rb = held.pop(b)
            keep, ids, times = confirmed.pop(b, ([], [], []))
            if keep:
                yield _receipt_batch(rb, keep, ids, times)

    try:
        for b, rb in enumerate(batches):
            held[b] = rb
            unsettled[b] = rb.num_rows
            topics = rb.column("topic").to_pylist()
            payloads = rb.column("data").to_pylist()
            for r, (topic, data, notes) in enumerate(zip(topics, payloads, _notes(rb, along))):
                while len(in_flight) >= max_in_flight:
                    settle_oldest()
                if errors:
                    break
                send(b, r, topic, data, notes)
            if errors:
                break
            yield from finished()
        while in_flight:
            settle_oldest()
        if errors:
            raise errors[0]
        yield from finished()
    finally:
        client.close()


def send_messages(
    messages: DataFrame,
    factory: PublisherFactory,
    *,
    mode: str = "sequential",
    max_in_flight: int = 100,
    confirm_timeout_s: float = DEFAULT_CONFIRM_TIMEOUT_S,
    along: Sequence[str] = (),
) -> DataFrame:
    """Receipts of sending each row's ``data`` to its ``topic`` path.

    ``messages`` must have ``topic`` (full path) and ``data`` (non-null bytes);
    every other column is carried through to the receipt row. The result adds
    ``output_message_id`` and ``confirmed_at``. It is lazy: the sends happen
    when it is written, once per action, so run exactly one action on it. The
    columns named in ``along`` are handed to the client with each message.
    """
    along = list(along)
    if mode not in ("sequential", "overlapped"):
        raise ValueError(f"unknown send mode {mode!r}")
    if max_in_flight < 1:
        raise ValueError("max_in_flight must be at least 1")
    spark = messages.sparkSession
    ship_package(spark)
    if spark.sparkContext.getConf().get("spark.speculation", "false").lower() == "true":
        raise RuntimeError("speculative execution would send messages twice; disable spark.speculation")
    out_schema = T.StructType(
        list(messages.schema.fields)
        + [
            T.StructField("output_message_id", T.StringType()),
            T.StructField("confirmed_at", T.TimestampType()),
        ]
    )
    timeout = float(confirm_timeout_s)
    if mode == "sequential":

        def run(batches):
            return _send_sequential(batches, factory, timeout, along)

    else:
        window = int(max_in_flight)

        def run(batches):
            return _send_overlapped(batches, factory, timeout, window, along)

    return messages.mapInArrow(run, out_schema)


def receipts_of(sent: DataFrame, batch_id: int | None = None, *extra: str) -> DataFrame:
    """Receipt rows of sent messages: short topic id, assigned id, time and its UTC text.

    ``extra`` columns of ``sent`` (such as ``ack_id``) are kept after the receipt columns.
    """
    batch = F.lit(batch_id).cast("bigint")
    return sent.select(
        short_topic_id("topic").alias("topic"),
        "output_message_id",
        "confirmed_at",
        utc_text("confirmed_at").alias("confirmed_at_text"),
        "payload_md5",
        batch.alias("batch_id"),
        *extra,
    )


class PublishEachRow:
    """``ForeachWriter`` that sends each row and waits for its confirmation.

    One client per partition and epoch, made in ``open`` and closed in
    ``close`` whether the partition succeeded or failed; a failed send raises
    and fails the task.
    """

    def __init__(self, factory: PublisherFactory, confirm_timeout_s: float = DEFAULT_CONFIRM_TIMEOUT_S):
        self.factory = factory
        self.confirm_timeout_s = confirm_timeout_s
        self.client = None

    def open(self, partition_id, epoch_id):
        self.client = self.factory()
        return True

    def process(self, row):
        self.client.publish(row["topic"], row["data"]).result(timeout=self.confirm_timeout_s)

    def close(self, error):
        if self.client is not None:
            self.client.close()
            self.client = None
