"""Near-duplicate embeddings against all cosines."""

import numpy as np
import pytest

from relayline.llm import embedding_duplicates as duplicates

SCHEMA = "vec_id long, embedding array<double>, copies string"


def expected(rows):
    usable = [(i, np.array(v) / np.abs(v).max()) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    links, group = {i: set() for i, *_ in rows}, {i: i for i, *_ in rows}
    for i, v in usable:
        for j, w in usable:
            if i != j and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.95:
                links[i].add(j)
    for _ in rows:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in group}
    return {i: (len(links[i]), group[i]) for i in links}


def clusters(seed=3):
    """Vectors alone, in groups of near copies, and in groups of exact copies."""
    random = np.random.default_rng(seed)
    rows = [random.normal(size=32) for _ in range(250)]
    for size in (2, 5, 60):
        centre = random.normal(size=32)
        rows += [centre + random.normal(scale=0.12, size=32) for _ in range(size)]
    rows += [random.normal(size=32)] * 40
    return [(int(i), v.tolist(), "own") for i, v in zip(random.permutation(len(rows)), rows)]


@pytest.mark.parametrize("part, visitors", [(2048, 8192), (16, 24)])
def test_links_match_all_cosines(spark, monkeypatch, part, visitors):
    monkeypatch.setattr(duplicates, "LIST_VECTORS", 32)
    monkeypatch.setattr(duplicates, "PART_MEMBERS", part)
    monkeypatch.setattr(duplicates, "PART_VISITORS", visitors)
    rows = clusters()
    found = {r.vec_id: (r.n_links, r.component_id) for r in duplicates.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    truth = expected(rows)
    assert all(found[i][0] <= truth[i][0] for i in truth)
    assert sum(n for n, _ in found.values()) >= 0.97 * sum(n for n, _ in truth.values())
    assert np.mean([found[i][1] == truth[i][1] for i in truth]) > 0.98


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 0.0], "a"), (2, [1e200, 0.0], "a"), (3, [1.0, 0.0, 0.0], "a"), (4, None, "a"), (5, [], "a"), (6, [0.0, 0.0], "a"),
        (7, [1.0, None], "a"), (8, [1.0, float("nan")], "a"), (9, [float("inf"), 1.0], "a"), (10, [2.0, 0.0], "b"),
    ]
    found = {r.vec_id: (r.n_links, r.component_id) for r in duplicates.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == expected(rows)
    repeated = duplicates.near_vectors(spark.createDataFrame(rows[:1] * 3 + [(None, [1.0, 0.0], "a")], SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in repeated) == [(0, 0, 0)] + [(1, 0, 1)] * 3
    assert duplicates.near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
