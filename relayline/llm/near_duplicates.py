"""Near-duplicate documents by similarity sketches, banding and exact verification.

A document is the set of its five-word shingles. Each set is sketched by hashing its elements into
the coordinates of the sketch in rounds, until every coordinate is filled, which takes far fewer
hashes than one minimum for each coordinate. Two sketches agree in a coordinate as often as their
sets overlap, so documents that agree in a whole band of coordinates are candidates. Candidates are
verified on their full sets, and links make groups.

Texts with equal sets are one class and are sketched into bands once. In each band's bucket all
classes are first compared with the smallest one. Only where that leaves a bucket in several groups
are its documents compared across groups, and only if they share one of their rarest shingles. So
neither large groups of copies nor passages that many documents share turn into all their pairs.

With 64 bands of 6 coordinates, a pair at the least similarity of 0.75 is missed with a chance of
four in a million. Null and empty texts and texts without words have an empty set and are linked
with nothing. Rows without an identifier can't be named by others and are linked with nothing.
Repeated rows share their group and verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relayline.deploy import ship_package
from relayline.llm.components import connected_components
from relayline.llm.joins import with_found
from relayline.llm.storage import stored
from relayline.llm.text import TextSlice, find_words, hash_runs, hash_spans, mix, text_slices
from relayline.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_PERCENT = 75
BANDS = 64
BAND_COORDINATES = 6

_HASH_BITS = np.uint64(48)
_HASH_MASK = np.uint64((1 << 48) - 1)


class ShingleSets(NamedTuple):
    """The distinct shingles of a slice of documents: sorted numbers with the document's place in
    the upper 16 bits and a 48-bit hash below."""

    keys: np.ndarray
    sizes: np.ndarray

    @property
    def document(self) -> np.ndarray:
        return (self.keys >> _HASH_BITS).astype(np.int64)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> ShingleSets:
    """Shingles over words with A-Z lower-cased. Fewer words than a shingle make one of them all."""
    words = find_words(data, bounds)
    hashes = hash_spans(data, words.starts, words.ends, fold_case=True)
    counts = np.diff(words.bounds)
    document = np.repeat(np.arange(len(counts)), counts)
    runs = hash_runs(hashes, size)
    whole = document[: len(runs)] == document[size - 1 :] if len(runs) else np.empty(0, bool)
    keys, owners = [runs[whole]], [document[: len(runs)][whole]]
    for length in range(1, size):
        few = np.flatnonzero(counts == length)
        if len(few):
            firsts = words.bounds[few]
            h = hashes[firsts]
            for k in range(1, length):
                h = mix(h + hashes[firsts + k])
            keys.append(mix(h + np.uint64(length)))
            owners.append(few)
    places = np.concatenate(owners).astype(np.uint64) << _HASH_BITS
    found = np.unique(places | (np.concatenate(keys) & _HASH_MASK))
    return ShingleSets(found, np.bincount((found >> _HASH_BITS).astype(np.int64), minlength=len(counts)))


def sketch(sets: ShingleSets, width: int = BANDS * BAND_COORDINATES) -> np.ndarray:
    """A row of ``width`` coordinates for each document.

    In each round every element falls into one coordinate. The smallest element of the first round
    that reaches a coordinate fills it. After ``width`` rounds, every element falls into the next
    coordinate in turn, which fills what is left.
    """
    empty = np.uint64((1 << 64) - 1)
    table = np.full(len(sets.sizes) * width, empty)
    missing = np.where(sets.sizes > 0, width, 0)
    elements, owner = sets.keys & _HASH_MASK, sets.document
    for turn in range(2 * width):
        if turn:
            going = missing[owner] > 0
            if not going.all():
                elements, owner = elements[going], owner[going]
        if not len(elements):
            break
        value = mix(elements + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        if turn < width:
            column = ((value >> np.uint64(40)) % np.uint64(width)).astype(np.int64)
            value = mix(value)
        else:
            column = turn - width
        cell = owner * width + column
        open_cell = table[cell] == empty
        cell, value = cell[open_cell], value[open_cell]
        np.minimum.at(table, cell, value)
        missing = missing - np.bincount(np.unique(cell) // width, minlength=len(missing))
    return table.reshape(-1, width)


def band_keys(table: np.ndarray, coordinates: int = BAND_COORDINATES) -> np.ndarray:
    """One hash for each band of each sketch."""
    parts = table.reshape(len(table), -1, coordinates)
    keys = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2])
    for k in range(coordinates):
        keys = mix(keys + parts[:, :, k])
    return keys


def _slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[TextSlice]:
    """Slices with no more documents than the upper bits of a shingle's number can tell apart."""
    return text_slices((batch.slice(k, 1 << 16) for batch in batches for k in range(0, batch.num_rows, 1 << 16)), column)


def _signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the set, and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            sets = shingle_sets(part.data, part.bounds)
            sums = []
            for salt in (np.uint64(1), np.uint64(2)):
                totals = np.concatenate([[np.uint64(0)], np.cumsum(mix((sets.keys & _HASH_MASK) + (salt << _HASH_BITS)))])
                ends = np.cumsum(sets.sizes)
                sums.append((totals[ends] - totals[ends - sets.sizes]).view(np.int64))
            keys = band_keys(sketch(sets)).view(np.int64)
            flat = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], keys.ravel())
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("doc_id"), pa.array(sets.sizes, pa.int64()), *map(pa.array, sums), flat],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _similar(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs a, b of documents whose full sets overlap by at least ``percent``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, "text_a"):
            other = next(text_slices([part.rows], "text_b", 1 << 62))
            first, second = shingle_sets(part.data, part.bounds), shingle_sets(other.data, other.bounds)
            both = np.intersect1d(first.keys, second.keys, assume_unique=True)
            shared = np.bincount((both >> _HASH_BITS).astype(np.int64), minlength=len(first.sizes))
            linked = 100 * shared >= percent * (first.sizes + second.sizes - shared)
            yield part.rows.select(["a", "b"]).filter(pa.array(linked))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(
        verify, "a long, b long"
    )


def _close(a: str, b: str, percent: int) -> str:
    """Sets of these sizes can be similar enough."""
    return f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})"


def _sharing_rare_shingles(texts: DataFrame, percent: int) -> DataFrame:
    """Pairs a, b of documents of different components that can be similar, none left out.

    Similar sets can't differ in all of their rarest shingles: if each set is put in order of how many
    documents have a shingle, the beginnings that are just longer than what similar sets may differ
    in have one in common. The smaller set of a pair has most of its shingles in common with the larger one,
    so a seventh of it is enough. A passage or template that many documents share comes later in that
    order and makes no pairs.
    """

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            sets = shingle_sets(part.data, part.bounds)
            owner = pa.array(sets.document)
            yield pa.RecordBatch.from_arrays(
                [
                    part.rows.column("doc_id").take(owner), part.rows.column("component").take(owner),
                    pa.array(sets.sizes[sets.document], pa.int64()), pa.array((sets.keys & _HASH_MASK).view(np.int64)),
                ],
                names=["doc_id", "component", "n", "shingle"],
            )

    listed = stored(
        texts.select("doc_id", "component", "text").mapInArrow(list_shingles, "doc_id long, component long, n long, shingle long"),
        "shingles",
    )
    counts = listed.groupBy("shingle").agg(
        F.count("*").alias("found_in"), (F.min("component") < F.max("component")).alias("across")
    )
    rarest = Window.partitionBy("doc_id").orderBy("found_in", "shingle")
    first = (
        listed.join(counts, "shingle").withColumn("place", F.row_number().over(rarest))
        .where(f"across and place <= n - ceil({percent} * n / 100) + 1").select("doc_id", "component", "n", "place", "shingle")
    )
    smaller = first.where(f"place <= n - ceil({2 * percent} * n / {100 + percent}) + 1").toDF("a", "group_a", "n_a", "place_a", "shingle")
    larger = first.toDF("b", "group_b", "n_b", "place_b", "shingle")
    # From the first shingle that two sets share, no more follow than either set has left.
    enough = f"{100 + percent} * (1 + least(n_a - place_a, n_b - place_b)) >= {percent} * (n_a + n_b)"
    pairs = smaller.join(larger, "shingle").where("struct(n_a, a) < struct(n_b, b) and group_a <> group_b").where(enough)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest identifier in the document's group."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stored(_signatures(docs), "signatures")
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = linkable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("a_class"), F.count("*").alias("copies"))
    members = (
        linkable.join(classes.select(F.col("a_class").alias("doc_id")), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select("doc_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("key"))
    )
    shared = members.groupBy("key").agg(F.count("*").alias("size"), F.min("doc_id").alias("a")).where("size > 1")
    # Only buckets with company stay: few of all, whatever the corpus.
    buckets = stored(members.join(shared, "key"), "buckets")
    involved = buckets.select("doc_id").distinct().hint("shuffle_hash")
    texts = stored(docs.join(involved, "doc_id").dropDuplicates(["doc_id"]), "texts")
    others = buckets.where("a <> doc_id").select("key", "a", F.col("doc_id").alias("b"), "n")
    firsts = buckets.where("a = doc_id").select("key", F.col("n").alias("n_a"))
    pairs = stored(others.join(firsts, "key").where(_close("n", "n_a", percent)).select("a", "b").distinct(), "pairs")
    links = stored(_similar(pairs, texts, percent), "links")
    groups = stored(connected_components(links), "groups")

    placed = buckets.where("size > 2").join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    split = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    apart = placed.join(split.select("key"), "key", "left_semi").select("doc_id", "component").distinct()
    across = _sharing_rare_shingles(texts.join(apart, "doc_id"), percent).join(pairs, ["a", "b"], "left_anti")
    more = stored(_similar(across, texts, percent), "links")
    if not more.isEmpty():
        groups = stored(connected_components(links.unionByName(more)), "groups")
    named = classes.join(groups, F.col("a_class") == F.col("node"), "left").select(
        "set_a", "set_b", "copies", F.coalesce("component", "a_class").alias("component_id")
    )
    found = with_found(linkable.select("doc_id", "n_shingles", "set_a", "set_b"), stored(named, "classes"), ["set_a", "set_b"], "copies")
    alone = signed.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.select("doc_id", "n_shingles", "component_id").unionByName(alone)


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of the corpus with its group of near-duplicates, of which the first is kept."""
    found = near_duplicates(read_table(spark, tables, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
