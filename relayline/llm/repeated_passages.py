"""Removal of passages that an earlier document has, by a depth-limited sort of suffixes.

Passages repeat where suffixes of two documents agree in their first 50 bytes, so suffixes need to
be ordered only that deep. Each pass orders them by the next digit and drops those that are settled:

1. The most significant digit of a suffix is the smallest hash of any 24 bytes within its first 50.
   Neighbouring suffixes mostly share it, so they form one run and travel as one. Runs whose digit no
   other document has are settled.
2. The next digit is the content of the whole run. Equal runs are repeated in full.
3. Where runs with the same first digit differ, their suffixes are ordered one by one, on all 50 bytes.

Equal groups are exactly the repeated windows. Runs that share a first digit are compared by a hash of
64 bits, single suffixes by two hashes with 96 bits.
Bytes are removed if any 50-byte string that covers them also starts in a document with a smaller
identifier. Null texts count as empty. Documents without an identifier come after all others, and
rows that share an identifier never remove each other's text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from relayline.llm.blocks import Block, answers, ask_corpus, count_parts, read_block, text_blocks
from relayline.llm.text import hash_spans, mix
from relayline.sources.tables import read_table

LEAST_BYTES = 50
DIGIT_BYTES = 24

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
SETTLED, REPEATED, OPEN = 0, 1, 2


def _window_hashes(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size, the hash of the window of that size from every place, by doubling."""
    h = mix(np.arange(256, dtype=np.uint64) + _FACTORS[1])[data]
    width, found = 1, {}
    while True:
        for size in sizes:
            if width <= size < 2 * width and len(data) >= size:
                # Two windows of the doubled size that overlap cover any size between.
                count = len(data) - size + 1
                found[size] = mix(h[:count] * _FACTORS[0] + h[size - width : size - width + count])
        if 2 * width > min(max(sizes), len(data)):
            return [found.get(size, np.empty(0, np.uint64)) for size in sizes]
        h, width = h[:-width] * _FACTORS[2] + h[width:], 2 * width
        h ^= h >> np.uint64(31)


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return values if width == size else np.minimum(values[: len(values) - size + width], values[size - width :])


class Runs(NamedTuple):
    """Runs of neighbouring suffixes with the same first digit, and what a block asks about them."""

    windows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    document: np.ndarray
    which: np.ndarray
    digit: np.ndarray
    content: np.ndarray
    owner: np.ndarray


def _runs(block: Block) -> Runs:
    """``which`` leads from a run to its distinct digit and content, whose smallest document in the
    block is ``owner``."""
    data, bounds, order = block.data, block.bounds, block.order
    digits, windows = _window_hashes(data, (DIGIT_BYTES, LEAST_BYTES))
    none = np.empty(0, np.int64)
    if not len(windows):
        return Runs(windows, none, none, none, none, windows, windows, none)
    first = _sliding_minimum(digits, LEAST_BYTES - DIGIT_BYTES + 1)
    # Suffixes that are too short have no window of their own.
    inside = np.zeros(len(data) + 1, np.int8)
    filled = np.diff(bounds) >= LEAST_BYTES
    inside[bounds[:-1][filled]] += 1
    inside[bounds[1:][filled] - LEAST_BYTES + 1] -= 1
    inside = np.cumsum(inside[: len(windows)], dtype=np.int8) > 0
    begins = inside.copy()
    begins[1:] &= (first[1:] != first[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(np.concatenate([inside[:-1] & (begins[1:] | ~inside[1:]), inside[-1:]])) + 1
    document = np.searchsorted(bounds, starts, "right") - 1
    content = hash_spans(data, starts, stops + LEAST_BYTES - 1)
    digit = first[starts]
    # Sorted by document within equal runs, the first is the smallest.
    by = np.lexsort((order[document], content, digit))
    new = np.concatenate([[True], (digit[by][1:] != digit[by][:-1]) | (content[by][1:] != content[by][:-1])])
    which = np.empty(len(starts), np.int64)
    which[by] = np.cumsum(new) - 1
    heads = by[new]
    return Runs(windows, starts, stops, document, which, digit[heads], content[heads], order[document[heads]])


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    # By the low half, so the high halves that are sent to a part are in order and compress well.
    return hashes.astype(np.uint32).astype(np.int64) % parts


def _group_heads(*columns: np.ndarray) -> np.ndarray:
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for x in columns:
        changed[1:] |= x[1:] != x[:-1]
    return changed


def _settle_runs(questions: list[np.ndarray]) -> np.ndarray:
    """Passes one and two, for the runs of all blocks whose first digit falls into this part."""
    digit, content, owner = questions
    by = np.lexsort((owner, content, digit))
    digit, own = digit[by], owner[by]
    same_digit, same_run = _group_heads(digit), _group_heads(digit, content[by])
    run, group = np.cumsum(same_run) - 1, np.cumsum(same_digit) - 1
    smallest = own[same_run][run]
    firsts = np.flatnonzero(same_digit)
    several = (np.minimum.reduceat(own, firsts) < np.maximum.reduceat(own, firsts)) if len(own) else same_digit
    runs_in_group = np.bincount(group, same_run) if len(own) else np.empty(0)
    state = np.where(several[group] & (runs_in_group[group] > 1), OPEN, SETTLED)
    found = np.empty(len(by), np.uint8)
    found[by] = np.where(smallest < own, REPEATED, state)
    return found


def _settle_windows(questions: list[np.ndarray]) -> np.ndarray:
    """Pass three: whether a smaller document than the asking one has the window."""
    window, content, owner = questions
    by = np.lexsort((owner, content, window))
    heads = _group_heads(window[by], content[by])
    found = np.empty(len(by), np.uint8)
    found[by] = owner[by][heads][np.cumsum(heads) - 1] < owner[by]
    return found


class Windows(NamedTuple):
    """The suffixes of open runs, and their distinct windows with a second hash and the smallest document of each."""

    places: np.ndarray
    which: np.ndarray
    window: np.ndarray
    content: np.ndarray
    owner: np.ndarray
    own: np.ndarray


def _open_windows(block: Block, runs: Runs, state: np.ndarray) -> Windows:
    own = block.order[runs.document]
    still = (state[runs.which] == OPEN) & (own == runs.owner[runs.which])
    sizes = (runs.ends - runs.starts)[still]
    places = np.arange(sizes.sum()) + np.repeat(runs.starts[still] - (np.cumsum(sizes) - sizes), sizes)
    own = np.repeat(own[still], sizes)
    window = runs.windows[places]
    by = np.lexsort((own, window))
    heads = _group_heads(window[by])
    which = np.empty(len(by), np.int64)
    which[by] = np.cumsum(heads) - 1
    first = places[by][heads]
    return Windows(places, which, window[by][heads], hash_spans(block.data, first, first + LEAST_BYTES), own[by][heads], own)


def _repeated_bytes(block: Block, runs: Runs, state: np.ndarray, windows: Windows, seen: np.ndarray) -> np.ndarray:
    """Which bytes of the block are to go."""
    own = block.order[runs.document]
    full = (state[runs.which] == REPEATED) | (own > runs.owner[runs.which])
    single = windows.places[(seen[windows.which] > 0) | (windows.own > windows.owner[windows.which])]
    edges = np.zeros(len(block.data) + 1, np.int32)
    np.add.at(edges, runs.starts[full], 1)
    np.subtract.at(edges, runs.ends[full] + LEAST_BYTES - 1, 1)
    np.add.at(edges, single, 1)
    np.subtract.at(edges, single + LEAST_BYTES, 1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document's doc_id, n_bytes, the ``removed`` spans of its bytes, and the bytes ``kept``."""
    blocks = text_blocks(docs)
    parts = count_parts(blocks)

    def ask_runs(block: Block, _: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        runs = _runs(block)
        return _part(runs.digit, parts), [
            (runs.digit >> np.uint64(32)).astype(np.uint32), runs.content, runs.owner,
        ]

    def run_states(runs: Runs, row: dict) -> np.ndarray:
        return answers(row["runs"], _part(runs.digit, parts), "u1")

    def ask_windows(block: Block, row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        runs = _runs(block)
        found = _open_windows(block, runs, run_states(runs, row))
        return _part(found.window, parts), [found.window, found.content.astype(np.uint32), found.owner]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for row in range(batch.num_rows):
                block = read_block(batch, row)
                replies = {name: batch.column(name)[row].as_py() for name in ("runs", "windows")}
                runs = _runs(block)
                state = run_states(runs, replies)
                open_windows = _open_windows(block, runs, state)
                seen = answers(replies["windows"], _part(open_windows.window, parts), "u1")
                gone = _repeated_bytes(block, runs, state, open_windows, seen)
                removed, kept = [], []
                for first, last in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
                    own = gone[first:last]
                    edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2)
                    removed.append([{"start": a, "end": b} for a, b in edges.tolist()])
                    kept.append(block.data[first:last][~own].tobytes())
                sizes = pa.array(np.diff(block.bounds), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [block.doc_ids, sizes, pa.array(removed, span), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "removed", "kept"],
                )

    asked = ask_corpus(blocks, parts, ask_runs, ["u4", "u8", "i8"], _settle_runs, "runs")
    asked = ask_corpus(asked, parts, ask_windows, ["u8", "u4", "i8"], _settle_windows, "windows")
    return asked.mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What every document of the corpus loses to earlier ones, and a checksum of what it keeps."""
    found = remove_repeats(read_table(spark, tables, "documents"))
    return found.selectExpr(
        "doc_id", "n_bytes",
        "aggregate(removed, 0L, (total, s) -> total + s.end - s.start) AS n_removed",
        "cast(size(removed) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
