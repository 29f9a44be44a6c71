"""Whole texts as NumPy arrays inside Arrow-based tasks.

Words are the runs of bytes other than ASCII white space. All functions work on a slice of
documents at once: the UTF-8 bytes of their texts in one array, and the bounds between them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 3 << 20

_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64
)


class TextSlice(NamedTuple):
    """Some rows of a batch, the bytes of their texts, and where each text begins and ends."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Where words begin and end, and the range of words that each document has."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Batches cut into slices of about ``limit`` bytes of text, so memory doesn't follow the batch
    size. A longer text makes a slice of its own. Null texts are empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        _, offsets, values = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.empty(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
            yield TextSlice(
                batch.slice(first, last - first), data[at[first] : at[last]], at[first : last + 1] - at[first]
            )
            first = last


@lru_cache(maxsize=1)
def _gaps() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """The words of a slice. No word spans two documents."""
    gap = _gaps()[data]
    begins, finishes = ~gap, ~gap
    begins[1:] &= gap[:-1]
    finishes[:-1] &= gap[1:]
    filled = bounds[:-1] < bounds[1:]
    firsts, lasts = bounds[:-1][filled], bounds[1:][filled] - 1
    begins[firsts] = ~gap[firsts]
    finishes[lasts] = ~gap[lasts]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, bounds))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(32))
    h *= _MULTIPLIERS[0]
    h ^= h >> np.uint64(29)
    h *= _MULTIPLIERS[1]
    h ^= h >> np.uint64(32)
    return h


@lru_cache(maxsize=2)
def _byte_codes(fold_case: bool) -> np.ndarray:
    letters = np.arange(256, dtype=np.uint64)
    if fold_case:
        letters[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mix(letters + _MULTIPLIERS[2])


_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if not _powers or len(_powers["up"]) < size:
        base = int(_MULTIPLIERS[3])
        for name, factor in (("up", base), ("down", pow(base, -1, 1 << 64))):
            table = np.full(max(size, SLICE_BYTES), factor, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"][:size], _powers["down"][:size]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each non-empty span of bytes. ``fold_case`` takes A-Z as a-z."""
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes(fold_case)[data] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def hash_runs(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` neighbouring hashes."""
    if len(values) < length:
        return np.empty(0, np.uint64)
    count = len(values) - length + 1
    h = values[:count].copy()
    for k in range(1, length):
        h *= _MULTIPLIERS[k % 4]
        h ^= h >> np.uint64(31)
        h += values[k : k + count]
    return mix(h)
