"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayline.llm.storage import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node that it can reach, as ``component``, for nodes with an edge.

    ``edges`` has the columns a and b. Each pass hangs the larger neighbours of every node, then
    the smaller ones, on the smallest neighbour, until only stars are left. The number of passes
    grows with the logarithm of the longest path. No pass needs the edges of a node in one place.
    """
    down = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    mark = None
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _smallest_neighbour(both).select("a", F.least("a", "least").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _smallest_neighbour(larger)
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = stored(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "edges")
        last, mark = mark, down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == last:
            break
    stars = down.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.unionByName(centres)
