"""Texts in compressed blocks, and questions that blocks ask about the whole corpus.

Some operators must know of each of many small pieces of a text whether, or how often, the rest of
the corpus has it. A block asks once for each distinct piece, however many of its documents hold it.
Questions about the same piece meet in the same part and are answered there, and each block gets one
answer back for each question. So what a task holds is bounded by the size of a part or a block,
even for pieces that every document has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayline.deploy import ship_package
from relayline.llm.storage import stored
from relayline.llm.text import text_slices

#: Bytes of text whose questions one part answers.
PART_BYTES = 24 << 20

BLOCK_SCHEMA = "block long, doc_ids array<long>, flags array<int>, bounds binary, size long, text binary"


class Block(NamedTuple):
    """Some documents: identifiers, a flag for each, and their texts with the bounds between them."""

    doc_ids: pa.Array
    flags: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    @property
    def order(self) -> np.ndarray:
        """Identifiers as numbers. Documents without one come last."""
        return self.doc_ids.fill_null((1 << 63) - 1).to_numpy(zero_copy_only=False)


def text_blocks(docs: DataFrame, flag: Column | None = None) -> DataFrame:
    """The documents' texts, stored once in blocks of about 3 MB before compression."""
    ship_package(docs.sparkSession)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The stored blocks keep these numbers, so later readers agree on them.
        first = TaskContext.get().partitionId() << 32
        codec = pa.Codec("zstd", 3)
        for number, part in enumerate(text_slices(batches)):
            raw = part.data.tobytes()
            row = [
                [first + number], [part.rows.column("doc_id").to_pylist()], [part.rows.column("flag").to_pylist()],
                [part.bounds.astype(np.int64).tobytes()], [len(raw)], [codec.compress(raw, asbytes=True)],
            ]
            names = ["block", "doc_ids", "flags", "bounds", "size", "text"]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(row, kinds)], names)

    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"),
        (F.lit(0) if flag is None else flag).cast("int").alias("flag"),
    )
    return stored(rows.mapInArrow(build, BLOCK_SCHEMA), "blocks")


def read_block(batch: pa.RecordBatch, row: int) -> Block:
    raw = pa.Codec("zstd").decompress(batch.column("text")[row].as_py(), batch.column("size")[row].as_py(), asbytes=True)
    return Block(
        batch.column("doc_ids")[row].values,
        batch.column("flags")[row].values.to_numpy(zero_copy_only=False),
        np.frombuffer(raw, np.uint8),
        np.frombuffer(batch.column("bounds")[row].as_py(), np.int64),
    )


def pack(columns: list[np.ndarray]) -> bytes:
    """Columns of numbers of one length, byte plane by byte plane, compressed."""
    planes = b"".join(np.ascontiguousarray(x).view(np.uint8).reshape(len(x), -1).T.tobytes() for x in columns)
    return len(planes).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def unpack(message: bytes, kinds: list[str]) -> list[np.ndarray]:
    raw = pa.Codec("zstd").decompress(message[8:], int.from_bytes(message[:8], "little"), asbytes=True)
    sizes = [np.dtype(kind).itemsize for kind in kinds]
    count, at, columns = len(raw) // sum(sizes), 0, []
    for kind, size in zip(kinds, sizes):
        plane = np.frombuffer(raw, np.uint8, count * size, at).reshape(size, count)
        columns.append(np.ascontiguousarray(plane.T).view(kind).ravel())
        at += count * size
    return columns


def count_parts(blocks: DataFrame) -> int:
    size = blocks.agg(F.sum("size")).first()[0] or 0
    return -(-size // PART_BYTES) or 1


Questions = tuple[np.ndarray, list[np.ndarray]]


def ask_corpus(
    blocks: DataFrame,
    parts: int,
    ask: Callable[[Block, dict[str, bytes]], Questions],
    kinds: list[str],
    answer: Callable[[list[np.ndarray]], np.ndarray],
    name: str,
) -> DataFrame:
    """The blocks with one more column ``name``, which :func:`answers` reads.

    ``ask`` gives the part of each question and the questions' columns, whose types ``kinds`` names.
    Earlier answers of the block are handed to it by column. ``answer`` gets the questions of all
    blocks to one part and gives a number below 2**32 for each, or several in columns.
    """
    earlier = [c for c in blocks.columns if c not in ("block", "doc_ids", "flags", "bounds", "size", "text")]

    def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, columns = ask(read_block(batch, row), {c: batch.column(c)[row].as_py() for c in earlier})
                order = np.argsort(part, kind="stable")
                used, first = np.unique(part[order], return_index=True)
                ends = [*first[1:].tolist(), len(order)]
                messages = [pack([x[order[a:b]] for x in columns]) for a, b in zip(first.tolist(), ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used, pa.int32()), pa.array([batch.column("block")[row].as_py()] * len(used), pa.int64()), pa.array(messages, pa.binary())],
                    names=["part", "block", "message"],
                )

    def answer_part(table: pa.Table) -> pa.Table:
        asked = [unpack(message.as_py(), kinds) for message in table.column("message")]
        sizes = [len(x[0]) for x in asked]
        found = answer([np.concatenate(x) for x in zip(*asked)])
        replies = [pack([np.ascontiguousarray(x)]) for x in np.split(found, np.cumsum(sizes)[:-1])]
        return pa.table({"block": table.column("block"), "part": table.column("part"), "reply": pa.array(replies, pa.binary())})

    asked = blocks.mapInArrow(questions, "part int, block long, message binary")
    replies = asked.groupBy("part").applyInArrow(answer_part, "block long, part int, reply binary")
    gathered = replies.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "reply"))).alias(name))
    return blocks.join(gathered, "block", "left")


def answers(replies: list[dict] | None, part: np.ndarray, kind: str) -> np.ndarray:
    """The answers to a block's questions, in the order in which it asked them."""
    order = np.argsort(part, kind="stable")
    found = np.concatenate([np.empty(0, kind), *(unpack(x["reply"], [kind])[0] for x in replies or [])])
    back = np.empty(len(order), kind)
    back[order] = found
    return back
