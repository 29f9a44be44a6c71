"""How much a document reads like a target set, by the difference of two cross-entropies.

Two bigram models of the same make share one vocabulary. One is counted over the target documents,
the other over the whole corpus. A document's score is what the first loses for each of its words
over what the second loses, so the lower the score, the more the document is like the target.
A document's own words are left out of both models when it is scored, or target documents would
find themselves there.

The counts of all bigrams of the corpus take part, none are dropped. Words are taken with A-Z
lower-cased. Null and empty texts and texts of one word have no bigram and score 0. Repeated rows are
scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayline.llm.blocks import Block, answers, ask_corpus, count_parts, read_block, text_blocks
from relayline.llm.expressions import whole_text, words
from relayline.llm.text import find_words, hash_runs, hash_spans, mix
from relayline.sources.tables import read_table

#: Added to every count, so that no bigram of the vocabulary is impossible.
SMOOTHING = 0.1


class Grams(NamedTuple):
    """A block's distinct bigrams and contexts, and how often each document has them."""

    keys: np.ndarray
    is_context: np.ndarray
    document: np.ndarray
    which: np.ndarray
    count: np.ndarray


def _grams(block: Block) -> Grams:
    found = find_words(block.data, block.bounds)
    hashes = hash_spans(block.data, found.starts, found.ends, fold_case=True)
    owner = np.repeat(np.arange(len(block.bounds) - 1), np.diff(found.bounds))
    inside = owner[:-1] == owner[1:]
    pairs, contexts = hash_runs(hashes, 2)[inside], mix(hashes[:-1][inside] + np.uint64(1))
    # The lowest bit tells contexts from bigrams.
    keys, which = np.unique(np.concatenate([pairs & ~np.uint64(1), contexts | np.uint64(1)]), return_inverse=True)
    owner = np.tile(owner[:-1][inside], 2)
    both, count = np.unique(owner * np.int64(max(len(keys), 1)) + which, return_counts=True)
    return Grams(keys, (keys & np.uint64(1)) > 0, both // max(len(keys), 1), both % max(len(keys), 1), count)


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)


def _targets(block: Block, places: list[int] | None) -> np.ndarray:
    chosen = np.zeros(len(block.bounds) - 1, bool)
    chosen[places or []] = True
    return chosen


def _total(questions: list[np.ndarray]) -> np.ndarray:
    """Counts over the corpus and over the target, as the two halves of a complex number."""
    low, high, corpus, target = questions
    _, which = np.unique(low + (high.astype(np.uint64) << np.uint64(32)), return_inverse=True)
    sums = np.bincount(which, corpus) + 1j * np.bincount(which, target)
    return sums[which].astype(np.complex64)


def cross_entropy_difference(docs: DataFrame, target: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """doc_id, n_bigrams, and the losses for each bigram: target_loss, corpus_loss and their
    difference, the score. ``target`` has the doc_id of each target document."""
    blocks = text_blocks(docs)
    parts = count_parts(blocks)
    folded = F.translate(whole_text(F.col("text")), ascii_uppercase, ascii_lowercase)
    vocabulary = docs.select(F.explode(words(folded)).alias("word")).agg(
        F.approx_count_distinct("word", 0.02)
    ).first()[0]
    chosen = (
        blocks.select("block", F.posexplode("doc_ids").alias("place", "doc_id"))
        .join(target.select("doc_id").distinct(), "doc_id")
        .groupBy("block").agg(F.collect_list("place").alias("targets"))
    )

    def ask(block: Block, row: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        grams = _grams(block)
        of_target = _targets(block, row["targets"])[grams.document]
        corpus = np.bincount(grams.which, grams.count, len(grams.keys))
        own = np.bincount(grams.which, grams.count * of_target, len(grams.keys))
        return _part(grams.keys, parts), [
            grams.keys.astype(np.uint32), (grams.keys >> np.uint64(32)).astype(np.uint8),
            corpus.astype(np.uint32), own.astype(np.uint32),
        ]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = read_block(batch, row)
                grams = _grams(block)
                counts = answers(batch.column("counts")[row].as_py(), _part(grams.keys, parts), "c8")[grams.which]
                of_target = _targets(block, batch.column("targets")[row].as_py())[grams.document]
                context = grams.is_context[grams.which]
                extra = np.where(context, smoothing * vocabulary, smoothing)
                sign = np.where(context, 1, -1) * grams.count
                size = len(block.bounds) - 1
                total = np.bincount(grams.document, np.where(context, grams.count, 0), size)
                losses = [
                    np.bincount(grams.document, sign * np.log(np.maximum(seen - own, 0) + extra), size) / np.maximum(total, 1)
                    for seen, own in ((counts.imag, grams.count * of_target), (counts.real, grams.count))
                ]
                yield pa.RecordBatch.from_arrays(
                    [block.doc_ids, pa.array(total.astype(np.int64)), *map(pa.array, losses), pa.array(losses[0] - losses[1])],
                    names=["doc_id", "n_bigrams", "target_loss", "corpus_loss", "score"],
                )

    asked = ask_corpus(
        blocks.join(chosen, "block", "left"), parts, ask, ["u4", "u1", "u4", "u4"], _total, "counts"
    )
    return asked.mapInArrow(score, "doc_id long, n_bigrams long, target_loss double, corpus_loss double, score double")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of the corpus, scored against the documents labelled as good."""
    good = read_table(spark, tables, "labels").where("quality = 1")
    return cross_entropy_difference(read_table(spark, tables, "documents"), good)
