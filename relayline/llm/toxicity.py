"""Toxicity of documents by multiple-instance learning.

A document is toxic if any of its sentences is, but only documents carry labels. Each sentence
gets a logistic score from its words and their beginnings. The noisy-or of the sentence scores,
one minus the product of their complements, is the document's score and is fitted to the labels.
The same weights then tell which sentences are to blame.

Null and empty texts have no sentence and score 0. Repeated rows are scored alike. Without any
labelled document every text scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relayline.deploy import ship_package
from relayline.llm.storage import stored
from relayline.llm.text import TextSlice, find_words, hash_spans, mix, text_slices
from relayline.sources.tables import read_table

#: Labelled documents that the weights are learned from, at most. A third of them may be toxic.
TRAINING_DOCUMENTS = 3000
#: Beginnings of words that count as features of their own, in bytes.
PREFIXES = (4, 5, 6)
#: How far beyond chance a feature must go with toxic documents to get a weight: twice the
#: log-likelihood ratio. At 24, about one feature in a million passes by accident.
LEAST_EVIDENCE = 24.0
STEPS = 150


class Sentences(NamedTuple):
    """Hashed features with the sentence that each belongs to, the document of each sentence, and
    the bytes that each sentence spans."""

    features: np.ndarray
    sentence: np.ndarray
    document: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _sentences(part: TextSlice) -> Sentences:
    data, bounds = part.data, part.bounds
    words = find_words(data, bounds)
    count = len(words.starts)
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(words.bounds))
    if not count:
        none = np.empty(0, np.int64)
        return Sentences(none.astype(np.uint64), none, none, none, none)
    # A sentence ends with its mark, a line or the text.
    lines = np.concatenate([[0], np.cumsum(data == ord("\n"))])
    ends = np.isin(data[words.ends - 1], np.frombuffer(b".!?", np.uint8))
    ends[:-1] |= (lines[words.starts[1:]] > lines[words.ends[:-1]]) | (document[1:] > document[:-1])
    ends[-1] = True
    sentence = np.cumsum(ends) - ends
    features = [hash_spans(data, words.starts, words.ends, fold_case=True)]
    for size in PREFIXES:
        cut = np.minimum(words.starts + size, words.ends)
        features.append(mix(hash_spans(data, words.starts, cut, fold_case=True) + np.uint64(size)))
    last = np.flatnonzero(ends)
    first = np.concatenate([[0], last[:-1] + 1])
    return Sentences(
        np.concatenate(features), np.tile(sentence, len(features)), document[last], words.starts[first], words.ends[last]
    )


class Model(NamedTuple):
    """Weights by sorted feature hash, and what every sentence with such a feature adds to them.

    Sentences without any of the features score 0, so long clean texts don't add up to toxic ones.
    """

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_scores(self, found: Sentences) -> np.ndarray:
        if len(self.keys):
            place = np.minimum(np.searchsorted(self.keys, found.features), len(self.keys) - 1)
            known = self.keys[place] == found.features
            # A feature counts once in a sentence.
            pairs = np.unique(found.sentence[known] * len(self.keys) + place[known])
            owners = pairs // len(self.keys)
            sums = np.bincount(owners, self.weights[pairs % len(self.keys)], len(found.document)) + self.bias
            return np.where(np.bincount(owners, minlength=len(sums)) > 0, _logistic(sums), 0.0)
        return np.zeros(len(found.document))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def noisy_or(scores: np.ndarray, document: np.ndarray, count: int) -> np.ndarray:
    """The chance that any sentence of a document is toxic."""
    return -np.expm1(np.bincount(document, np.log1p(-np.minimum(scores, 1 - 1e-12)), count))


def _telling(with_feature: np.ndarray, toxic_with: np.ndarray, count: int, toxic: int) -> np.ndarray:
    """Features found in toxic documents more often than chance explains."""

    def likelihood(hits: np.ndarray, of: np.ndarray) -> np.ndarray:
        rate = np.clip(hits / np.maximum(of, 1), 1e-12, 1 - 1e-12)
        return hits * np.log(rate) + (of - hits) * np.log1p(-rate)

    without, toxic_without = count - with_feature, toxic - toxic_with
    evidence = 2 * (
        likelihood(toxic_with, with_feature)
        + likelihood(toxic_without, without)
        - likelihood(np.array(toxic), np.array(count))
    )
    return (evidence >= LEAST_EVIDENCE) & (toxic_with * count > toxic * with_feature)


def fit(keys: np.ndarray, which: np.ndarray, sentence: np.ndarray, document: np.ndarray, toxic: np.ndarray) -> Model:
    """Weights that fit the noisy-or of sentence scores to document labels, by gradient steps.

    ``which`` and ``sentence`` pair features, as places in ``keys``, with the sentences that have them. ``document``
    has each sentence's document and ``toxic`` each document's label.
    """
    if not len(which):
        return Model(np.empty(0, np.uint64), np.empty(0), -30.0)
    size, count = len(keys), len(toxic)
    weights, bias = np.ones(size), -2.0
    speed, bias_speed = np.full(size, 1e-6), 1e-6
    for _ in range(STEPS):
        scores = _logistic(bias + np.bincount(sentence, weights[which], len(document)))
        chance = np.clip(noisy_or(scores, document, count), 1e-9, 1 - 1e-9)
        slope = np.where(toxic, -(1 - chance) / chance, 1.0)[document] * scores
        step = np.bincount(which, slope[sentence], size) + 0.01 * weights
        speed += step**2
        weights -= 0.5 * step / np.sqrt(speed)
        bias_step = slope.sum()
        bias_speed += bias_step**2
        bias -= 0.2 * bias_step / np.sqrt(bias_speed)
    return Model(keys, weights, float(bias))


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each feature of a slice, with the documents and toxic documents that have it."""
    for part in text_slices(batches):
        found = _sentences(part)
        toxic = part.rows.column("toxic").to_numpy() > 0
        keys, which = np.unique(found.features, return_inverse=True)
        pairs = np.unique(which * np.int64(len(toxic)) + found.document[found.sentence])
        feature, owner = pairs // len(toxic), pairs % len(toxic)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys.view(np.int64)),
                pa.array(np.bincount(feature, minlength=len(keys)), pa.int64()),
                pa.array(np.bincount(feature, toxic[owner], len(keys)).astype(np.int64)),
            ],
            names=["feature", "documents", "toxic_documents"],
        )


def _telling_features(sample: DataFrame) -> np.ndarray:
    """Sorted hashes of the features that go with toxic documents. They are chosen before they are collected."""
    count, toxic = sample.agg(F.count("*"), F.coalesce(F.sum(F.expr("int(toxic > 0)")), F.lit(0))).first()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            told = _telling(batch.column("documents").to_numpy(), batch.column("toxic_documents").to_numpy(), count, toxic)
            yield batch.select(["feature"]).filter(pa.array(told))

    counts = sample.mapInArrow(_feature_counts, "feature long, documents long, toxic_documents long").groupBy("feature").agg(
        F.sum("documents").alias("documents"), F.sum("toxic_documents").alias("toxic_documents")
    )
    # Features of clean documents alone never tell.
    chosen = counts.where("toxic_documents > 0").mapInArrow(choose, "feature long").toArrow()
    return np.sort(chosen.column("feature").to_numpy().view(np.uint64))


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Model:
    """A model from at most ``limit`` labelled documents, chosen by a hash of their identifier.

    ``labels`` has doc_id and toxic. Only telling features, and which sentences have them, are collected, so
    the Spark driver's memory doesn't follow the length of the texts.
    """
    ship_package(docs.sparkSession)
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")
    )
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = known.where("toxic > 0").orderBy(*order).limit(limit // 3).unionByName(
        known.where("toxic <= 0").orderBy(*order).limit(limit - limit // 3)
    )
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    sample = stored(texts.select("toxic", "text"), "toxicity-sample")
    keys = _telling_features(sample)

    def sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = _sentences(part)
            place = np.minimum(np.searchsorted(keys, found.features), len(keys) - 1)
            told = keys[place] == found.features
            # Pairs of sentence and feature, each once and in the order of sentences.
            pairs = np.unique(found.sentence[told] * np.int64(len(keys)) + place[told])
            sentence, which = pairs // len(keys), pairs % len(keys)
            cuts = np.searchsorted(found.document[sentence], np.arange(part.rows.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("toxic"), *(
                    pa.LargeListArray.from_arrays(cuts, pa.array(x, pa.int64())).cast(pa.list_(pa.int64())) for x in (sentence, which)
                )],
                names=["toxic", "sentence", "which"],
            )

    if not len(keys):
        return Model(keys, np.empty(0), -30.0)
    rows = sample.mapInArrow(sentences, "toxic int, sentence array<long>, which array<long>").toArrow().combine_chunks()
    owner = np.repeat(np.arange(rows.num_rows), pc.list_value_length(rows.column("sentence")).to_numpy())
    sentence, which = (pc.list_flatten(rows.column(name)).to_numpy() for name in ("sentence", "which"))
    # Sentences are numbered by slice, so two documents may use the same numbers.
    changed = np.concatenate([[True], (owner[1:] != owner[:-1]) | (sentence[1:] != sentence[:-1])])
    return fit(keys, which, np.cumsum(changed) - 1, owner[changed], rows.column("toxic").to_numpy() > 0)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Each document's score, with its likeliest toxic sentence and that sentence's own score."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*shared.value)
        for part in text_slices(batches):
            found = _sentences(part)
            single = own.sentence_scores(found)
            count = part.rows.num_rows
            worst = np.lexsort((-single, found.document))
            firsts = np.searchsorted(found.document[worst], np.arange(count + 1))
            raw = part.data.tobytes()
            sentences, highest = [None] * count, np.zeros(count)
            for doc in np.flatnonzero(firsts[:-1] < firsts[1:]).tolist():
                k = worst[firsts[doc]]
                highest[doc] = single[k]
                if single[k] >= 0.5:
                    sentences[doc] = raw[found.starts[k] : found.ends[k]].decode("utf-8", "replace")
            yield pa.RecordBatch.from_arrays(
                [
                    part.rows.column("doc_id"),
                    pa.array(np.clip(noisy_or(single, found.document, count), 0.0, 1.0)),
                    pa.array(highest),
                    pa.array(sentences, pa.string()),
                ],
                names=["doc_id", "score", "sentence_score", "sentence"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(scores, "doc_id long, score double, sentence_score double, sentence string")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in five, by a checksum of its identifier."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Scores for every document, learned from the labels of documents that aren't held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, tables, "labels").where(~held_out(F.col("doc_id"))))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentence_score", "sentence",
    )
