"""Packing tokenized documents into training sequences.

Documents are tokenized in parallel and cut only where they are longer than a sequence. Packing
needs the lengths alone: pieces are dealt at random into groups of bounded size, and each group
starts from best fit in decreasing order and is then improved by local search, which moves or
exchanges pieces between underfull sequences as long as the sum of squared fills grows. A group
leaves about one sequence underfull, whatever the number of groups.

Null texts count as empty and give one piece that holds the end token alone. Repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayline.deploy import ship_package
from relayline.llm.storage import stored
from relayline.llm.text import find_words, hash_spans, text_slices
from relayline.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
GROUP_PIECES = 8192
#: Words whose ids a task keeps in memory before it starts afresh.
KNOWN_WORDS = 1_000_000


class WordTokenizer:
    """Token ids of texts, from the ids of their distinct words.

    Fits tokenizers that drop white space and never join across it.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self._encode = Tokenizer.from_str(definition).encode_batch_fast
        self._forget()

    def _forget(self) -> None:
        self._keys = np.empty(0, np.uint64)
        self._at = np.empty(0, np.int64)
        self._counts = np.empty(0, np.int64)
        self._ids = np.array([END_ID], np.uint32)

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        ids = [x.ids for x in self._encode(words, add_special_tokens=False)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        at = len(self._ids) + np.cumsum(counts) - counts
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum()))
        place = np.searchsorted(self._keys, keys)
        self._keys = np.insert(self._keys, place, keys)
        self._at = np.insert(self._at, place, at)
        self._counts = np.insert(self._counts, place, counts)
        self._ids = np.concatenate([self._ids, flat])

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a slice of documents, each closed by the end token, and their bounds."""
        words = find_words(data, bounds)
        keys, first, which = np.unique(hash_spans(data, words.starts, words.ends), return_index=True, return_inverse=True)
        if len(self._keys) > KNOWN_WORDS:
            self._forget()
        new = np.searchsorted(self._keys, keys, "right") == np.searchsorted(self._keys, keys)
        if new.any():
            self._learn(data, keys[new], words.starts[first[new]], words.ends[first[new]])
        place = np.searchsorted(self._keys, keys)[which]
        at = np.insert(self._at[place], words.bounds[1:], 0)
        counts = np.insert(self._counts[place], words.bounds[1:], 1)
        ends = np.cumsum(counts)
        take = np.arange(ends[-1]) + np.repeat(at - (ends - counts), counts)
        closing = words.bounds[1:] + np.arange(len(bounds) - 1)
        return self._ids[take], np.concatenate([[0], ends[closing]])


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One for each Python worker, which later tasks find with the words that it knows."""
    return WordTokenizer(definition)


def tokenize(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: doc_id, piece, start, length and ids.

    ``ids`` holds little-endian unsigned 32-bit numbers. ``tokenizer_file`` is read on the Spark
    driver, so executors don't need it.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _tokenizer(definition.value)
        for rows, data, bounds in text_slices(batches):
            ids, ends = tokenizer.encode(data, bounds)
            sizes = np.diff(ends)
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, sizes[doc] - start)
            begins = ends[:-1][doc] + start
            raw = ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").take(pa.array(doc)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array([raw[4 * a : 4 * b] for a, b in zip(begins.tolist(), (begins + length).tolist())], pa.binary()),
                ],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A sequence for each piece: longest first, each into the fullest sequence that has room."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence has exactly r tokens of room
    where = np.empty(len(sizes), np.int64)
    count = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, target, count = capacity, count, count + 1
        where[item] = target
        by_room[room - size].append(target)
        rooms |= 1 << (room - size)
    return where


def _improve(sizes: np.ndarray, where: np.ndarray, capacity: int) -> np.ndarray:
    """Local search from a given packing.

    Takes the emptiest sequences first. One or two of a sequence's pieces move into another one,
    into free room or in exchange for a smaller piece, if that raises the sum of squared fills.
    Of all such steps the one that fills its target best is taken. Ends when none is left.
    """
    fill = np.bincount(where, sizes, int(where.max()) + 1).astype(np.int64)
    open_items = np.flatnonzero(fill[where] < capacity)
    members: dict[int, list[int]] = {}
    for item in open_items.tolist():
        members.setdefault(int(where[item]), []).append(item)
    # A slot is what a step takes out of a target: one of its pieces, or nothing.
    slot_bin = np.concatenate([where[open_items], np.fromiter(members, np.int64, len(members))])
    slot_size = np.concatenate([sizes[open_items], np.zeros(len(members), np.int64)])
    slot_item = np.concatenate([open_items, np.full(len(members), -1)])
    slot_of = {item: k for k, item in enumerate(open_items.tolist())}
    changed = True
    while changed:
        changed = False
        for source in sorted(members, key=lambda b: fill[b]):
            while members[source]:
                own = members[source]
                room = capacity - fill[slot_bin] + slot_size
                other = slot_bin != source
                best = None
                singles = [(int(sizes[a]), (a,)) for a in own]
                pairs = [(int(sizes[a] + sizes[b]), (a, b)) for k, a in enumerate(own) for b in own[k + 1 :]]
                for total, chosen in {x[0]: x for x in singles + pairs}.values():
                    gain = total - slot_size
                    # Squares grow when the target ends up fuller than the source was.
                    able = np.flatnonzero(other & (gain > 0) & (room >= total) & (fill[slot_bin] + gain > fill[source]))
                    if len(able):
                        k = able[np.argmin(room[able] - total)]
                        left = int(room[k] - total)
                        if best is None or (left, -gain[k]) < best[0]:
                            best = ((left, -gain[k]), k, chosen, int(gain[k]))
                if best is None:
                    break
                _, k, chosen, gain = best
                target, back = int(slot_bin[k]), int(slot_item[k])
                for item in chosen:
                    own.remove(item)
                    members[target].append(item)
                    slot_bin[slot_of[item]] = where[item] = target
                if back >= 0:
                    members[target].remove(back)
                    own.append(back)
                    slot_bin[slot_of[back]] = where[back] = source
                fill[target] += gain
                fill[source] -= gain
                changed = True
            if not members[source]:
                keep = (slot_bin != source) | (slot_item >= 0)
                if not keep.all():
                    slot_bin, slot_size, slot_item = slot_bin[keep], slot_size[keep], slot_item[keep]
        members = {b: own for b, own in members.items() if own}
    return where


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give each piece a sequence and its offset there. Needs the column ``length``; others stay."""
    ship_package(pieces.sparkSession)
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    full = pieces.where(F.col("length") >= capacity).select(
        "*", (F.monotonically_increasing_id() * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rest = pieces.where(F.col("length") < capacity)
    groups = max(1, -(-rest.count() // group_pieces))
    schema = rest.schema.simpleString()[len("struct<") : -1]

    def fill_group(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        sizes = group["length"].to_numpy(np.int64)
        where = _improve(sizes, _best_fit(sizes, capacity), capacity)
        group = group.drop(columns="_group").assign(sequence_id=((key[0] << 32) + where) * 2)
        return group.assign(offset=group.groupby("sequence_id")["length"].cumsum() - group["length"])

    dealt = rest.withColumn("_group", F.floor(F.rand(17) * groups).cast("long"))
    return full.unionByName(
        dealt.groupBy("_group").applyInPandas(fill_group, f"{schema},sequence_id:bigint,offset:bigint")
    )


def packed_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document of the corpus in sequences of 2048 tokens, with a checksum of each piece's ids.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default the environment names it in
    ``TOKENIZER_DIR``.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenize(read_table(spark, tables, "documents"), file)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
