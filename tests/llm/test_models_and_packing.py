"""Trained scores by held-out accuracy, and packing by an exact round trip."""

import collections
import math
import os
import random
import re

import numpy as np
import pytest

from relayline.llm import domain_scores, packing, toxicity


def _sentences(rng, words, count):
    return " ".join(" ".join(rng.choices(words, k=8)) + "." for _ in range(count))


def test_toxic_sentences_are_learned_from_document_labels(spark):
    rng = random.Random(4)
    plain = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    rows = []
    for k in range(400):
        text = _sentences(rng, plain, 6)
        rows.append((k, text + " you zorgon there." if k % 4 == 0 else text, int(k % 4 == 0)))  # an invented insult
    docs = spark.createDataFrame([*((k, text) for k, text, _ in rows), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, toxic) for k, _, toxic in rows[:300]] + [(1, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert all((found[k].score >= 0.5) == bool(toxic) for k, _, toxic in rows[300:])
    assert found[304].sentence == "you zorgon there."
    assert found[900].score == found[901].score == 0


def test_only_telling_features_are_collected(spark):
    # Long invented texts whose words are all different, and one invented insult.
    rows = [(k, " ".join(f"w{k}x{j}" for j in range(2000)) + (". zorgon" if k % 2 else ""), k % 2) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert len(model.keys) == 4  # the word and its three beginnings


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(docs, model).first().score == 0


def test_texts_like_the_target_score_lower(spark):
    rng = random.Random(6)
    target, other = (["".join(rng.choices(letters, k=4)) for _ in range(40)] for letters in ("abcd", "wxyz"))
    rows = [(k, _sentences(rng, target if k % 2 else other, 10)) for k in range(80)] + [(98, None), (99, "word")]
    good = spark.createDataFrame([(k,) for k in range(1, 60, 2)], "doc_id long")
    found = {r.doc_id: r for r in domain_scores.cross_entropy_difference(spark.createDataFrame(rows, "doc_id long, text string"), good).collect()}
    assert max(found[k].score for k in range(61, 80, 2)) < min(found[k].score for k in range(60, 80, 2))
    assert (found[98].n_bigrams, found[98].score, found[99].score) == (0, 0, 0)


def test_losses_match_models_counted_one_by_one(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["a", "A", "b", "É", "é", "c."], k=rng.randint(0, 30))) for _ in range(30)] + [None]
    good = set(range(0, 30, 3))
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) for text in texts]
    size = len({word for own in words for word in own})

    def loss(own, others):
        pairs = collections.Counter(pair for x in others for pair in zip(x, x[1:]))
        firsts = collections.Counter(word for x in others for word in x[:-1])
        chances = [(pairs[a, b] + 0.1) / (firsts[a] + 0.1 * size) for a, b in zip(own, own[1:])]
        return -sum(map(math.log, chances)) / max(len(chances), 1)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    target = spark.createDataFrame([(k,) for k in good], "doc_id long")
    for r in domain_scores.cross_entropy_difference(docs, target).collect():
        others = [k for k in range(len(texts)) if k != r.doc_id]
        want = [loss(words[r.doc_id], [words[k] for k in chosen]) for chosen in (good.difference([r.doc_id]), others)]
        assert [r.target_loss, r.corpus_loss, r.score] == pytest.approx([*want, want[0] - want[1]], abs=1e-4)


def test_packed_pieces_give_back_every_document(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(8)
    texts = ["Don't stop, É!" * rng.randint(1, 60) + " end" for _ in range(60)] + [None, "", " \n", "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack(packing.tokenize(docs, file, capacity=128), capacity=128, group_pieces=20).toPandas()
    plain = Tokenizer.from_file(file)
    for doc_id, text in enumerate(texts):
        own = pieces[pieces.doc_id == doc_id].sort_values("piece")
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own.ids])
        assert ids.tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert group.offset.tolist() == [0, *np.cumsum(group.length)[:-1]] and group.length.sum() <= 128


def test_local_search_never_packs_worse():
    rng = np.random.default_rng(1)
    for _ in range(20):
        sizes = rng.integers(1, 101, 120)
        start = packing._best_fit(sizes, 100)
        better = packing._improve(sizes, start.copy(), 100)
        assert np.bincount(better, sizes).max() <= 100
        assert len(np.unique(better)) <= len(np.unique(start))
