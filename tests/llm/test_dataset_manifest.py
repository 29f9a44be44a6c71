"""The manifest against a plain tree built in Python."""

import hashlib

from pyspark.sql import functions as F

from relayline.llm import dataset_manifest as manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(nodes):
    """The last hash over the nodes, and the hashes before and after each on its way there."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            start = place // 16 * 16
            path.append(("".join(nodes[start:place]), "".join(nodes[place + 1 : start + 16])))
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
        places = [place // 16 for place in places]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for name, number, text in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0)):
        groups.setdefault(name, []).append((number, leaf(name, number, text)))
    trees = {name: grow([h for _, h in members]) for name, members in groups.items()}
    root, above = grow([trees[name][0] for name in groups])
    return sorted(
        (h, trees[name][0], root, tuple(path + top))
        for (name, members), top in zip(groups.items(), above)
        for (_, h), path in zip(members, trees[name][1])
    )


def proofs(spark, rows):
    docs = spark.createDataFrame(rows, "name string, number long, text string")
    leaves = docs.withColumn("leaf", manifest.row_hash("name", "number", "text")).withColumn("size", F.lit("own")).withColumn("tree", F.lit(1))
    return manifest.with_proofs(leaves, "name", "number")


def test_paths_match_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(manifest, "SLICE_LEAVES", 7)
    rows = [("big", i, f"text {i}") for i in range(300)] + [(f"s{i}", i, None) for i in range(20)]
    rows += [(None, 5, "no name"), ("", 6, ""), ("é", 7, "é"), ("big", None, "no number")]
    found = proofs(spark, rows)
    assert {"size", "tree", "number"} <= set(found.columns)
    got = sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in found.collect())
    assert got == expected(rows)


def test_proofs_hold_and_tell_changes(spark):
    rows = [("a", i, "Text") for i in range(40)]
    found = proofs(spark, rows).select(
        "root", manifest.folded(F.col("leaf"), F.col("path")).alias("own"),
        manifest.folded(manifest.row_hash("name", "number", F.lower("text")), F.col("path")).alias("changed"),
    )
    assert all(r.own == r.root != r.changed for r in found.collect())


def test_lone_repeated_and_missing_rows(spark):
    (lone,) = proofs(spark, [("a", 1, "x")]).collect()
    assert lone.path == [] and lone.leaf == lone.subroot == lone.root
    assert len(proofs(spark, [("a", 1, "x")] * 20).collect()) == 20
    assert proofs(spark, []).collect() == []
