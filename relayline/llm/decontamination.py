"""Benchmark passages in documents, also where some of their words were changed.

An item that may have ``e`` edits is cut into ``e + 1`` pieces of neighbouring words. Each edit alters
one piece at most, so every copy within that limit still holds a whole piece, wherever its changes
lie. Places where a document has a piece of an item are candidates, which are verified by their exact
edit distance in words. No copy within the limit is missed.

Words are compared in lower case. Items of fewer than ``LEAST_WORDS`` words are found as exact copies
only, and their rows are marked, as such copies can't be told from common phrases. Null and empty texts contain nothing. Repeated documents
each get their own rows; repeated items are searched for once each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayline.deploy import ship_package
from relayline.llm.text import find_words, hash_runs, hash_spans, text_slices
from relayline.sources.tables import read_table

#: Edits that a copy may have, as a share of the item's words.
MOST_EDITS = 0.2
#: Words that an item needs for its altered copies to count.
LEAST_WORDS = 8
#: Words of a piece that are looked up; longer pieces are found by their first ones.
LONGEST_RUN = 8
#: What is sent to the executors at once.
BLOCK_ITEMS = 20_000
BLOCK_BYTES = 32 << 20


class Items(NamedTuple):
    """A block of benchmark items: identifiers, words, the words of each, the edits that its copies may
    have, and by their number of words the sorted hashes of all pieces, each with its item and its place
    in the item."""

    ids: list
    words: np.ndarray
    bounds: np.ndarray
    most_edits: np.ndarray
    pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


def prepare_items(ids: list, texts: list[str], most_edits: float) -> Items:
    raw = [text.encode() for text in pc.utf8_lower(pa.array(texts, pa.string())).to_pylist()]
    bounds = np.cumsum([0, *map(len, raw)])
    data = np.frombuffer(b"".join(raw), np.uint8)
    found = find_words(data, bounds)
    words = hash_spans(data, found.starts, found.ends)
    sizes = np.diff(found.bounds)
    edits = np.where(sizes >= LEAST_WORDS, most_edits * sizes, 0).astype(int)
    counts = np.where(sizes > 0, edits + 1, 0)
    item = np.repeat(np.arange(len(sizes)), counts)
    turn = np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)
    first, after = (k * sizes[item] // counts[item] for k in (turn, turn + 1))
    lengths = np.minimum(after - first, LONGEST_RUN)
    pieces = {}
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        hashes = hash_runs(words, length)[found.bounds[item[own]] + first[own]]
        order = np.argsort(hashes, kind="stable")
        pieces[length] = (hashes[order], item[own][order], first[own][order])
    return Items(ids, words, found.bounds, edits, pieces)


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The fewest word edits between an item and any part of a text, and where that part lies."""
    places = np.arange(len(text) + 1)
    costs, starts = np.zeros(len(text) + 1, np.int64), places.copy()
    for k, word in enumerate(item, 1):
        changed = np.concatenate([[k], np.minimum(costs[:-1] + (text != word), costs[1:] + 1)])
        origin = np.concatenate([[0], np.where(costs[:-1] + (text != word) <= costs[1:] + 1, starts[:-1], starts[1:])])
        # Words that only the text has cost one each, counted from the best place before them.
        rest = changed - places
        best = np.minimum.accumulate(rest)
        source = np.maximum.accumulate(np.where(rest == best, places, 0))
        costs, starts = best + places, origin[source]
    end = int(costs.argmin())
    return int(costs[end]), int(starts[end]), end


def _candidates(words: np.ndarray, bounds: np.ndarray, items: Items) -> np.ndarray:
    """Rows of (item, document, place) where a document has a piece of an item. The place is where the
    item would start if nothing before the piece was added or left out."""
    found = [np.empty((0, 3), np.int64)]
    for length, (hashes, owners, offsets) in items.pieces.items():
        runs = hash_runs(words, length)
        first, last = np.searchsorted(hashes, runs), np.searchsorted(hashes, runs, "right")
        hits = np.flatnonzero(last > first)
        counts = (last - first)[hits]
        piece = np.repeat(first[hits] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        at = np.repeat(hits, counts)
        found.append(np.stack([owners[piece], np.searchsorted(bounds, at, "right") - 1, at - offsets[piece]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def _search(items: Items, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lowered = (pa.RecordBatch.from_arrays([b.column("doc_id"), pc.utf8_lower(b.column("text"))], names=["doc_id", "text"]) for b in batches)
    for part in text_slices(lowered):
        spans = find_words(part.data, part.bounds)
        words = hash_spans(part.data, spans.starts, spans.ends)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        solved = (-1, -1, -1)  # item, document, and the last place whose copies were all compared
        for item, doc, place in _candidates(words, spans.bounds, items).tolist():
            fewest = best.get((doc, item), (1 << 30,))[0]
            if not fewest or solved[:2] == (item, doc) and place <= solved[2]:
                continue
            own = items.words[items.bounds[item] : items.bounds[item + 1]]
            most = int(items.most_edits[item])
            low = max(int(spans.bounds[doc]), place - most)
            high = min(int(spans.bounds[doc + 1]), place + len(own) + 2 * most)
            solved = (item, doc, place + most)
            # Each of the item's words that a copy lacks is an edit.
            if np.isin(words[low:high], own).sum() < len(own) - most:
                continue
            edits, start, end = edit_distance(own, words[low:high])
            if edits <= most and edits < fewest:
                best[doc, item] = (edits, low + start - int(spans.bounds[doc]), low + end - int(spans.bounds[doc]))
        rows = sorted(best.items())
        yield pa.RecordBatch.from_arrays(
            [
                part.rows.column("doc_id").take(pa.array([doc for (doc, _), _ in rows], pa.int64())),
                pa.array([items.ids[item] for (_, item), _ in rows], pa.int64()),
                pa.array([int(items.sizes[item]) for (_, item), _ in rows], pa.int64()),
                *(pa.array([found[k] for _, found in rows], pa.int64()) for k in range(3)),
                pa.array([bool(items.sizes[item] < LEAST_WORDS) for (_, item), _ in rows], pa.bool_()),
            ],
            names=["doc_id", "item_id", "n_words", "edits", "first_word", "end_word", "is_short"],
        )


def _blocks(benchmark: DataFrame, most_edits: float) -> Iterator[Items]:
    """The benchmark in blocks of bounded size, read one partition at a time."""
    ids, texts, size = [], [], 0
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    for row in rows.toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
        if len(ids) >= BLOCK_ITEMS or size >= BLOCK_BYTES:
            yield prepare_items(ids, texts, most_edits)
            ids, texts, size = [], [], 0
    yield prepare_items(ids, texts, most_edits)


def find_passages(docs: DataFrame, benchmark: DataFrame, most_edits: float = MOST_EDITS) -> DataFrame:
    """The best copy of each benchmark item in each document that holds one: doc_id, item_id, the
    item's n_words, the copy's edits, where it lies in the document's words, and whether the item is so
    short that only exact copies count. ``most_edits`` is the share of a longer item's words, below 1,
    that a copy may have as edits."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = []
    for block in _blocks(benchmark, most_edits):
        shared = spark.sparkContext.broadcast(tuple(block))
        found.append(
            docs.mapInArrow(
                lambda batches, shared=shared: _search(Items(*shared.value), batches),
                "doc_id long, item_id long, n_words long, edits long, first_word long, end_word long, is_short boolean",
            )
        )
    return reduce(DataFrame.unionByName, found)


def leaked_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of the corpus that holds a benchmark item, with the item."""
    return find_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
