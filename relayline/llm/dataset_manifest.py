"""A Merkle manifest of a dataset: one hash for all of it, and for every row a proof that it belongs.

Every row is a leaf. The leaves of a group stand in order, and every 16 neighbours become the hash of
their texts until one is left; the groups' last hashes are the leaves of one more such tree. The path
of a row holds its neighbours in each of these steps, so whoever has the row, its path and the last
hash can check the row without the dataset.

Leaves are numbered in slices of neighbours. A slice can derive most nodes on the paths of its leaves
by itself. It asks once for those that it can't, at most 30 a step, however many of its leaves need
them, and then writes the paths of all its leaves. A group that holds most rows is spread over many
slices, and many small groups share one.

Nulls have a form of their own in a leaf. Rows without an order come first, and repeated rows are
leaves of their own. The path of a lone row is empty and its leaf is the last hash. An empty table has
no rows and no last hash.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from relayline.deploy import ship_package
from relayline.llm.storage import stored
from relayline.sources.tables import read_table

FANOUT = 16
SLICE_LEAVES = 4096
PARTITION_LEAVES = 16 * SLICE_LEAVES

PATH = "array<struct<left:string,right:string>>"
_DIGITS = 64


def row_hash(*columns: Column | str) -> Column:
    """SHA-256 of the values in turn, each with its length in bytes before it, so that no two rows
    have the same form. Null is a dash."""

    def field(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The last hash that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_hash(path: Column) -> Column:
    """SHA-256 of all hashes on a path."""
    steps = F.transform(path, lambda step: F.concat(step["left"], step["right"]))
    return F.sha2(F.array_join(steps, ""), 256)


class Forest(NamedTuple):
    """Trees over ordered leaves.

    ``leaves`` has each leaf's slice, tree and place in the tree; ``runs`` the range of places that a
    slice has of a tree, and the tree's size; ``nodes`` the inner nodes by step; ``roots`` the last
    hash of each tree.
    """

    leaves: DataFrame
    runs: DataFrame
    nodes: DataFrame
    roots: DataFrame


def _grow(items: DataFrame) -> Forest:
    """Trees over ``items``, which has the columns tree, order, leaf and item."""
    spark = items.sparkSession
    # Equal rows may be any number, so a row number keeps them from sharing one partition.
    items = stored(items.withColumn("row", F.monotonically_increasing_id()), "leaves")
    keys = ["tree", "order", "leaf", "row"]
    parts = max(-(-items.count() // PARTITION_LEAVES), spark.sparkContext.defaultParallelism)
    ranged = stored(items.repartitionByRange(parts, *keys).withColumn("part", F.spark_partition_id()), "ranges")
    number = F.row_number().over(Window.partitionBy("part").orderBy(*keys)) - 1
    sliced = stored(
        ranged.withColumn("number", number)
        .withColumn("slice", F.col("part").cast("long") * (1 << 32) + F.floor(F.col("number") / SLICE_LEAVES))
        .drop("part", "row"),
        "slices",
    )
    found = sliced.groupBy("tree", "slice").agg(F.count("*").alias("count"), F.min("number").alias("start"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    runs = stored(
        found.withColumn("first", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
        .withColumn("size", F.sum("count").over(tree)),
        "runs",
    )
    leaves = stored(
        sliced.join(runs, ["tree", "slice"])
        .withColumn("place", F.col("first") + F.col("number") - F.col("start"))
        .drop("number", "start", "first", "count"),
        "places",
    )

    largest = runs.agg(F.max("size")).first()[0] or 0
    level = leaves.select("tree", "place", F.col("leaf").alias("hash"), "size")
    roots = level.where("size = 1").select("tree", F.col("hash").alias("subroot"))
    nodes = None
    step = 0
    while largest > 1:
        step += 1
        run = F.sort_array(F.collect_list(F.struct("place", "hash")))
        level = stored(
            level.where("size > 1")
            .groupBy("tree", F.floor(F.col("place") / FANOUT).alias("above"))
            .agg(
                F.sha2(F.array_join(F.transform(run, lambda x: x["hash"]), ""), 256).alias("hash"),
                F.ceil(F.first("size") / FANOUT).alias("size"),
            )
            .select("tree", F.col("above").alias("place"), "hash", "size", F.lit(step).alias("step")),
            "nodes",
        )
        nodes = level if nodes is None else nodes.unionByName(level)
        roots = roots.unionByName(level.where("size = 1").select("tree", F.col("hash").alias("subroot")))
        largest = -(-largest // FANOUT)
    if nodes is None:
        nodes = level.limit(0).withColumn("step", F.lit(0))
    return Forest(leaves, runs, nodes, roots)


def _missing_nodes(forest: Forest) -> DataFrame:
    """The nodes beside a slice's own that its paths need: slice, tree, step, place and hash."""
    largest = forest.runs.agg(F.max("size")).first()[0] or 0
    needs, step = [], 0
    while largest > 1:
        width = FANOUT**step
        own_first, own_last = f"(first div {width})", f"((first + count - 1) div {width})"
        size = f"((size + {width - 1}) div {width})"
        begin = f"{own_first} div {FANOUT} * {FANOUT}"
        end = f"least(({own_last} div {FANOUT} + 1) * {FANOUT}, {size}) - 1"
        beside = F.expr(f"explode(filter(sequence({begin}, {end}), x -> x < {own_first} or x > {own_last}))")
        needs.append(
            forest.runs.where(f"{size} > 1").select("slice", "tree", F.lit(step).alias("step"), beside.alias("place"))
        )
        step, largest = step + 1, -(-largest // FANOUT)
    at_leaves = forest.leaves.select("tree", "place", F.col("leaf").alias("hash"))
    inner = forest.nodes.select("tree", "step", "place", "hash")
    if not needs:
        return at_leaves.limit(0).select(F.lit(0).cast("long").alias("slice"), "tree", F.lit(0).alias("step"), "place", "hash")
    found = needs[0].join(at_leaves, ["tree", "place"])
    if len(needs) > 1:
        above = needs[1]
        for more in needs[2:]:
            above = above.unionByName(more)
        found = found.unionByName(above.join(inner, ["tree", "step", "place"]))
    return found.select("slice", "tree", "step", "place", "hash")


class _Step(NamedTuple):
    """One step of a slice's paths: the hashes of whole runs in one text, the place at which it
    begins, and the number of nodes in the tree at this step."""

    text: str
    begin: int
    size: int

    def sides(self, place: int) -> tuple[str, str]:
        """The hashes before and after a node in its run."""
        run = place // FANOUT * FANOUT
        start, at = (run - self.begin) * _DIGITS, (place - self.begin) * _DIGITS
        end = (min(run + FANOUT, self.size) - self.begin) * _DIGITS
        return self.text[start:at], self.text[at + _DIGITS : end]


def _climb(first: int, own: list[str], size: int, others: dict[int, dict[int, str]]) -> list[_Step]:
    """All steps from neighbouring leaves to their tree's last hash. ``others`` has the missing
    nodes by step and place."""
    steps = []
    while size > 1:
        beside = others.get(len(steps), {})
        begin = first // FANOUT * FANOUT
        end = min(((first + len(own) - 1) // FANOUT + 1) * FANOUT, size)
        before = [beside[place] for place in range(begin, first)]
        after = [beside[place] for place in range(first + len(own), end)]
        text = "".join(before + own + after)
        steps.append(_Step(text, begin, size))
        run = FANOUT * _DIGITS
        own = [hashlib.sha256(text[at : at + run].encode()).hexdigest() for at in range(0, len(text), run)]
        first, size = first // FANOUT, -(-size // FANOUT)
    return steps


def _with_paths(forest: Forest, crowns: DataFrame) -> DataFrame:
    """The leaves with subroot, root and path. ``crowns`` has, for each tree, its subroot, the root
    above and the path between them."""
    ship_package(crowns.sparkSession)
    empty = F.array().cast(PATH)
    above = forest.runs.select("slice", "tree").join(crowns, "tree").select(
        "slice", "tree", F.lit(-1).alias("step"), F.lit(-1).cast("long").alias("place"), F.lit("").alias("hash"), "subroot", "root", "crown"
    )
    asked = _missing_nodes(forest).select(
        "slice", "tree", "step", "place", "hash", F.lit("").alias("subroot"), F.lit("").alias("root"), empty.alias("crown")
    )
    result = StructType([forest.leaves.schema["item"]])
    for name in ("subroot", "root"):
        result = result.add(name, "string")
    result = result.add("path", DataType.fromDDL(PATH))

    def expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        leaves = leaves.sort_by([("tree", "ascending"), ("place", "ascending")])
        others, crowned = {}, {}
        for row in fetched.to_pylist():
            if row["step"] < 0:
                crowned[row["tree"]] = row
            else:
                others.setdefault(row["tree"], {}).setdefault(row["step"], {})[row["place"]] = row["hash"]
        trees, places = leaves.column("tree").to_pylist(), leaves.column("place").to_pylist()
        sizes, hashes = leaves.column("size").to_pylist(), leaves.column("leaf").to_pylist()
        left, right, bounds, subroots, roots = [], [], [0], [], []
        at = 0
        while at < len(trees):
            tree, end = trees[at], at
            while end < len(trees) and trees[end] == tree:
                end += 1
            steps = _climb(places[at], hashes[at:end], sizes[at], others.get(tree, {}))
            crown = crowned[tree]
            for place in places[at:end]:
                for step in steps:
                    before, after = step.sides(place)
                    left.append(before)
                    right.append(after)
                    place //= FANOUT
                left.extend(x["left"] for x in crown["crown"])
                right.extend(x["right"] for x in crown["crown"])
                bounds.append(len(left))
            subroots += [crown["subroot"]] * (end - at)
            roots += [crown["root"]] * (end - at)
            at = end
        path = pa.ListArray.from_arrays(
            pa.array(bounds, pa.int32()),
            pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], names=["left", "right"]),
        )
        found = [leaves.column("item"), pa.array(subroots, pa.string()), pa.array(roots, pa.string()), path]
        return pa.table(found, names=["item", "subroot", "root", "path"])

    return forest.leaves.groupBy("slice").cogroup(above.unionByName(asked).groupBy("slice")).applyInArrow(expand, result)


def with_proofs(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """The rows of ``leaves`` with subroot, root and path. Trees are made of the column leaf, one for
    each value of ``group``, by ``order``; one more tree joins the groups in byte order."""
    # Null comes before every group, also before an empty name.
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    item = F.struct(*[F.col(c) for c in leaves.columns])
    forest = _grow(leaves.select(key.alias("tree"), F.col(order).alias("order"), "leaf", item.alias("item")))
    names = forest.roots.select(
        F.lit("").alias("tree"), F.col("tree").alias("order"), F.col("subroot").alias("leaf"), F.struct("tree", "subroot").alias("item")
    )
    joined = _grow(names)
    tops = _with_paths(joined, joined.roots.select("*", F.col("subroot").alias("root"), F.array().cast(PATH).alias("crown")))
    crowns = stored(tops.select("item.*", "root", F.col("path").alias("crown")), "crowns")
    return _with_paths(forest, crowns).select("item.*", "subroot", "root", "path")


def document_proofs(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its leaf, the hashes of its source and of the corpus, and whether its proof
    holds. In a fifth of the documents A-Z are lower-cased first, which the proof must tell."""
    documents = read_table(spark, tables, "documents")
    changed = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = documents.select(
        "doc_id", "source",
        row_hash(*before, F.col("text")).alias("leaf"),
        F.when(tampered, row_hash(*before, changed)).alias("changed_leaf"),
    )
    proofs = with_proofs(leaves, "source", "doc_id")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root",
        path_hash(F.col("path")).alias("proof_sha256"),
        folded(F.coalesce("changed_leaf", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
