"""Near-duplicate embeddings, found through a product-quantised index and confirmed by exact cosines.

The index deals all vectors to coarse lists and writes what is left of each beside its list's centre in
a few one-byte codes, one for each subspace. A vector visits, with its codes alone, the lists whose
border it is near to. There the distance of each list member to a visitor is looked up in tables of
the member's products with every code. The loss of the codes is known for each visitor and added, so the
look-up never drops a pair that is close enough. What stays is compared by exact cosines.

Equal vectors are one and count as often as they occur. Lists and their visitors are cut into parts of
bounded size that meet each other once, and a part reports how many links each vector has and who is the
smallest that it reaches there. So no pair is written out, also where thousands are near each other.

Only the choice of lists can lose links: those of vectors that lie further from the border between their
lists than ``REACH``. At a cosine of 0.95 that is more than twice what a change in random directions
shifts a vector of 64 numbers, so over 97 in 100 links are found, and more of the closer ones.

Vectors that are null, empty or zero, or that hold null, NaN or infinity, link with nothing, nor do vectors
of different lengths or rows without identifier. Repeated rows are one vector and share its result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayline.deploy import ship_package
from relayline.llm.components import connected_components
from relayline.llm.joins import with_found
from relayline.llm.storage import stored
from relayline.sources.tables import read_table

LEAST_COSINE = 0.95
REACH = 0.1
#: Numbers in the sample of vectors that the index is fitted on. All vectors are indexed.
SAMPLE_NUMBERS = 8 << 20
#: Vectors that a list aims at, as long as the sample has eight for each list.
LIST_VECTORS = 256
SUBSPACES = 16
CODES = 256
#: Members and visitors of a list that meet in one task.
PART_MEMBERS = 2048
PART_VISITORS = 8192


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows, filled up with zeros, and their lengths. Rows are scaled by powers of two, which
    changes no cosine and keeps squares finite."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = np.diff(column.offsets.to_numpy())
    if len(sizes) and (sizes == width).all():
        rows = flat.reshape(-1, width)
    else:
        rows = np.zeros((len(sizes), width))
        rows[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    _, exponent = np.frexp(np.abs(rows).max(axis=1, initial=0))
    return np.ldexp(rows, -exponent[:, None]), sizes


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres**2).sum(axis=1) / 2
    step = max(1, (1 << 22) // len(centres))
    return np.concatenate([np.argmax(rows[i : i + step] @ centres.T - half, axis=1) for i in range(0, len(rows), step)])


def _means(rows: np.ndarray, count: int, rounds: int) -> np.ndarray:
    """Centres of ``count`` groups of rows, by repeated assignment and averaging."""
    centres = rows[np.random.default_rng(count).permutation(len(rows))[:count]]
    for _ in range(rounds):
        group = _nearest(rows, centres)
        order = np.argsort(group, kind="stable")
        found, first = np.unique(group[order], return_index=True)
        sizes = np.diff(np.append(first, len(rows)))
        centres[found] = np.add.reduceat(rows[order], first, axis=0) / sizes[:, None]
    return centres


class Index(NamedTuple):
    """Unit centres of the lists and, for each subspace, the vectors that its codes stand for."""

    centres: np.ndarray
    codebooks: np.ndarray

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The list of each unit vector, its codes, and the length of what they lose."""
        home = _nearest(rows, self.centres)
        rest = (rows - self.centres[home]).reshape(len(rows), SUBSPACES, -1)
        codes = np.stack([_nearest(rest[:, s], self.codebooks[s]) for s in range(SUBSPACES)], axis=1)
        lost = rest - self.codebooks[np.arange(SUBSPACES), codes]
        return home, codes.astype(np.uint8), np.linalg.norm(lost.reshape(len(rows), -1), axis=1)

    def visits(self, rows: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and list for each list before a vector's own whose border is within reach."""
        scores = rows @ self.centres.T
        behind = scores[np.arange(len(rows)), home][:, None] - scores
        row, other = np.nonzero((behind <= 2 * REACH) & (np.arange(len(self.centres)) < home[:, None]))
        apart = np.linalg.norm(self.centres[home[row]] - self.centres[other], axis=1)
        near = behind[row, other] <= REACH * apart
        return row[near], other[near]

    def products(self, members: np.ndarray, home: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """About the cosine of each member with each visitor, which is given by its list and codes."""
        lists, which = np.unique(home, return_inverse=True)
        total = (members @ self.centres[lists].T)[:, which]
        parts = members.reshape(len(members), SUBSPACES, -1)
        for s in range(SUBSPACES):
            table = parts[:, s] @ self.codebooks[s].T
            total += table[:, codes[:, s]]
        return total


def fit_index(sample: np.ndarray, lists: int) -> Index:
    width = max(1, -(-sample.shape[1] // SUBSPACES)) * SUBSPACES
    rows = np.zeros((max(1, len(sample)), width), np.float32)
    rows[: len(sample), : sample.shape[1]] = sample
    centres = _means(rows, lists, rounds=6)
    length = np.linalg.norm(centres, axis=1, keepdims=True)
    centres = np.where(length > 1e-6, centres / np.maximum(length, 1e-6), np.eye(1, width, dtype=np.float32))
    rows = rows[: 64 * CODES]
    rest = (rows - centres[_nearest(rows, centres)]).reshape(len(rows), SUBSPACES, -1)
    codebooks = np.stack([_means(rest[:, s], min(CODES, len(rows)), rounds=6) for s in range(SUBSPACES)])
    return Index(centres.astype(np.float32), codebooks.astype(np.float32))


def _fit(points: DataFrame, count: int, length: int) -> Index:
    """An index fitted on about ``SAMPLE_NUMBERS`` numbers of the points' vectors."""
    most = SAMPLE_NUMBERS // max(1, length)
    share = min(1.0, most / max(1, count))
    drawn = points.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select("vector").toArrow()
    rows, _ = _matrix(drawn.column("vector"), length)
    return fit_index(_unit(rows).astype(np.float32), int(np.clip(count // LIST_VECTORS, 1, max(1, len(rows) // 8))))


def _reached(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest identifier that each row reaches through a symmetric table of links."""
    least = ids.copy()
    while True:
        best = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(axis=1))
        if (best == least).all():
            return least
        least = best


def _links(points: DataFrame, percent: float) -> DataFrame:
    """id, links and least, once or more for each point with a link: how many vectors it is linked with in
    one part of the index, and the smallest identifier that it reaches there.

    ``points`` has different vectors: id, copies and vector.
    """
    spark = points.sparkSession
    count, length = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    length = length or 1
    index = spark.sparkContext.broadcast(_fit(points, count, length))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = index.value
        step = max(1, (1 << 22) // len(found.centres))
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                rows = _unit(_matrix(batch.column("vector"), found.width)[0]).astype(np.float32)
                home, codes, lost = found.encode(rows)
                row, other = found.visits(rows, home)
                ends = np.searchsorted(row, np.arange(len(rows) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"), batch.column("vector"), pa.array(home, pa.int32()),
                        pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(lost, pa.float32()),
                        pa.ListArray.from_arrays(ends, pa.array(other, pa.int32())),
                    ],
                    names=["id", "vector", "list", "codes", "lost", "visits"],
                )

    kind = points.schema["vector"].dataType.simpleString()
    coded = stored(
        points.mapInArrow(encode, f"id long, vector {kind}, list int, codes binary, lost float, visits array<int>"), "codes"
    )
    # One row for each list, of which the bounded sample allows few.
    members = coded.groupBy("list").agg(F.count("*").alias("members"))
    visitors = coded.select(F.explode("visits").alias("list")).groupBy("list").agg(F.count("*").alias("visitors"))
    parts = F.ceil(F.col("members") / PART_MEMBERS)
    crowd = F.coalesce("visitors", F.lit(0)) + F.when(parts > 1, F.col("members")).otherwise(0)
    sizes = F.broadcast(
        stored(
            members.join(visitors, "list", "left").select(
                "list", parts.cast("int").alias("parts"), F.greatest(F.ceil(crowd / PART_VISITORS), F.lit(1)).cast("int").alias("shares")
            ),
            "lists",
        )
    )
    mark = F.xxhash64("id")
    placed = coded.join(sizes, "list").withColumn("part", F.pmod(mark, F.col("parts")).cast("int"))
    hosts = placed.select("list", "part", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), "id", "vector", "codes", "lost")
    share = F.pmod(F.shiftright(mark, 20), F.col("shares")).cast("int").alias("share")
    coming = coded.select("id", F.col("list").alias("home"), "codes", "lost", F.explode("visits").alias("list")).join(sizes, "list")
    at_home = placed.where("part > 0").select(
        "list", F.explode(F.sequence(F.lit(0), F.col("part") - 1)).alias("part"), share, "id", F.col("list").alias("home"), "codes", "lost"
    )
    guests = at_home.unionByName(
        coming.select("list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), share, "id", "home", "codes", "lost")
    )

    def choose(key: tuple[pa.Scalar, ...], hosts: pa.Table, guests: pa.Table) -> pa.Table:
        """The members and visitors that the codes leave a partner."""
        found = index.value
        place = [x.as_py() for x in key]
        rows = _unit(_matrix(hosts.column("vector"), found.width)[0]).astype(np.float32)
        met = np.zeros(len(rows), bool)

        def look_up(table: pa.Table, home: np.ndarray, own: bool) -> np.ndarray:
            codes = np.frombuffer(b"".join(table.column("codes").to_pylist()), np.uint8).reshape(-1, SUBSPACES)
            least = percent - 1e-5 - table.column("lost").to_numpy()
            partnered = np.zeros(len(home), bool)
            for start in range(0, len(home) if len(rows) else 0, 512):
                part = slice(start, start + 512)
                close = found.products(rows, home[part], codes[part]) >= least[part]
                if own:
                    close[np.arange(len(home))[part], np.arange(close.shape[1])] = False
                np.logical_or(met, close.any(axis=1), out=met)
                partnered[part] = close.any(axis=0)
            return partnered

        seen = look_up(guests, guests.column("home").to_numpy().astype(np.int64), False)
        if place[2] == 0:
            met |= look_up(hosts, np.full(len(rows), place[0]), True)
        ids = [*hosts.column("id").to_numpy()[met].tolist(), *guests.column("id").to_numpy()[seen].tolist()]
        return pa.table(
            {
                "list": pa.array([place[0]] * len(ids), pa.int32()), "part": pa.array([place[1]] * len(ids), pa.int32()),
                "share": pa.array([place[2]] * len(ids), pa.int32()), "id": pa.array(ids, pa.int64()),
                "member": pa.array(np.arange(len(ids)) < met.sum()),
            }
        )

    spot = ["list", "part", "share"]
    names = ["to_list", "to_part", "to_share", "id", "home", "codes", "lost"]
    guests = guests.select(*spot, *names[3:]).toDF(*names)
    chosen = hosts.groupBy(spot).cogroup(guests.groupBy(names[:3]))
    near = stored(chosen.applyInArrow(choose, "list int, part int, share int, id long, member boolean"), "candidates")

    def confirm(group: pa.Table) -> pa.Table:
        """Links by exact cosines between members, and between members and visitors."""
        member = group.column("member").to_numpy()
        group = group.take(pa.array(np.argsort(~member, kind="stable")))
        hosts, first = int(member.sum()), group.column("share")[0].as_py() == 0
        rows, sizes = _matrix(group.column("vector"), length)
        ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy()
        norms = np.linalg.norm(rows, axis=1)
        linked = (rows[:hosts] @ rows.T) / (norms[:hosts, None] * norms) >= percent
        linked &= sizes[:hosts, None] == sizes
        linked[np.arange(hosts), np.arange(hosts)] = False
        if not first:
            linked[:, :hosts] = False
        totals = linked @ copies
        totals = np.concatenate([totals, copies[:hosts] @ linked[:, hosts:]])
        reach = ids.copy()
        while True:
            # Members hear from all that they are linked with, then visitors from members.
            best = reach.copy()
            far = np.iinfo(np.int64).max
            best[:hosts] = np.minimum(best[:hosts], np.where(linked, reach, far).min(axis=1, initial=far))
            best[hosts:] = np.minimum(best[hosts:], np.where(linked[:, hosts:], best[:hosts, None], far).min(axis=0, initial=far))
            if (best == reach).all():
                break
            reach = best
        found = totals > 0
        return pa.table({"id": ids[found], "links": totals[found].astype(np.int64), "least": reach[found]})

    return near.join(points, "id").groupBy(spot).applyInArrow(confirm, "id long, links long, least long")


def near_vectors(vectors: DataFrame, percent: float = LEAST_COSINE) -> DataFrame:
    """vec_id, n_links and component_id of every row of ``vectors``, which has vec_id and embedding."""
    ship_package(vectors.sparkSession)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", usable.alias("usable"))
    keys = [F.xxhash64(F.lit(salt), "embedding").alias(name) for name, salt in (("key_a", 1), ("key_b", 2))]
    keyed = rows.where("usable").select("vec_id", *keys, F.col("embedding").alias("vector"))
    named = keyed.groupBy("vec_id").agg(F.min(F.struct("key_a", "key_b")).alias("key"))
    classes = stored(named.groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).select("key.*", "id", "copies"), "classes")
    same = ["key_a", "key_b"]
    points = stored(
        keyed.withColumnRenamed("vec_id", "id").join(classes, ["id", *same]).dropDuplicates(["id"]).select("id", "copies", "vector"), "points"
    )
    links = stored(_links(points, percent), "links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("least").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = stored(
        classes.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
            *same, "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        ),
        "found",
    )
    linked = with_found(keyed.select("vec_id", *same), found, same, "copies").select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone)


def vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector of the table with its group of near-duplicates, of which the first is kept."""
    found = near_vectors(read_table(spark, tables, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
