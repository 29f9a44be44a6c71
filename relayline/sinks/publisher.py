"""Publisher clients.

A publisher has ``publish(topic, data) -> Future[str]`` (the future resolves to
the id the topic assigns) and ``close()``. Jobs never ship a client: they ship a
picklable *factory* and build one client per task on the executor, so nothing
held by the Spark driver is needed where messages are sent. A job may hand more
of a message's row to ``publish`` as named arguments, such as its ordering key.

:class:`FilePublisher` is a publisher that writes to a folder instead of a
broker. The folder may be in any store that tasks can write to. Each client
writes files of JSON lines of its own and confirms a message once its line is stored. It
serves dry runs, audits of what a relay would send, and tests;
:func:`read_published` reads the folder back as a table.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayline import fsutil
from relayline.sinks.lines import LineWriter, check_folder


class Publisher(Protocol):
    def publish(self, topic: str, data: bytes, **notes: str | None) -> Future: ...

    def close(self) -> None: ...


PublisherFactory = Callable[[], Publisher]


class _Confirmation(Future):
    """A confirmation that stores what is waiting when it is asked for."""

    def __init__(self, store: Callable[[], None]):
        super().__init__()
        self._store = store

    def result(self, timeout: float | None = None) -> str:
        if not self.done():
            self._store()
        return super().result(timeout)


class FilePublisher:
    """Publishes each message as one JSON line.

    Where files can't be appended to, messages wait until one of them is to be confirmed and are
    then stored together. Named arguments are kept in the line as ``notes``.
    """

    def __init__(self, folder: str):
        self._lines = LineWriter(folder, "part")
        self._waiting: list[tuple[dict, Future]] = []
        self._closed = False

    def publish(self, topic: str, data: bytes, **notes: str | None) -> Future:
        if self._closed:
            raise RuntimeError("publisher is closed")
        if data is None:
            raise ValueError("a null payload cannot be published")
        record = {
            "topic": topic,
            "message_id": str(uuid.uuid4().int >> 1),
            "data": base64.b64encode(bytes(data)).decode("ascii"),
        }
        if notes:
            record["notes"] = notes
        confirmation = _Confirmation(self._store)
        self._waiting.append((record, confirmation))
        if self._lines.grows:
            self._store()
        return confirmation

    def _store(self) -> None:
        waiting, self._waiting = self._waiting, []
        try:
            self._lines.append([record for record, _ in waiting])
        except Exception as error:
            for _, confirmation in waiting:
                confirmation.set_exception(error)
            return
        for record, confirmation in waiting:
            confirmation.set_result(record["message_id"])

    def close(self) -> None:
        self._closed = True
        self._store()
        self._lines.close()


@dataclass(frozen=True)
class FilePublisherFactory:
    """Picklable factory of :class:`FilePublisher` clients for one folder."""

    folder: str

    def __post_init__(self):
        check_folder(self.folder)

    def __call__(self) -> FilePublisher:
        return FilePublisher(self.folder)


PUBLISHED_SCHEMA = "topic string, message_id string, data string, notes map<string,string>"


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Messages a :class:`FilePublisher` folder received: topic, message_id, data, notes."""
    if fsutil.exists(spark, folder):
        raw = spark.read.schema(PUBLISHED_SCHEMA).option("pathGlobFilter", "*.jsonl").json(folder)
    else:
        raw = spark.createDataFrame([], PUBLISHED_SCHEMA)
    return raw.select("topic", "message_id", F.unbase64("data").alias("data"), "notes")
