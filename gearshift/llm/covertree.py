"""Near-duplicate vectors: all pairs of at least a given cosine, by cover trees.

Vectors are scaled to length one, where a cosine bound is a distance bound.
The top of the tree is a set of centres, more of them for larger tables if that
helps; every vector belongs to its nearest centre's cell, and visits other cells only
if their covering radius and the plane between both centres leave room for a partner.  Inside a cell both sides are split further, each level
with half the radius of the one above, and pairs of nodes are dropped if their
centres lie further apart than both radii and the bound.  What remains is
compared exactly.  Where vectors have no structure at a level (too many
children), the node isn't split and its members are compared in blocks.

Clustered vectors are thus sent to a few small cells each.  Vectors that all lie about
equally far apart can't be pruned by any radius; comparing them exactly takes work that
grows with the square of their number, in blocks of bounded size.

Equal vectors are merged first.  Of rows that repeat a vec_id with different vectors, one
is compared for all; an empty table gives an empty result.  Null and zero vectors, and vectors with null
or non-finite parts, are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gearshift.llm.components import connected_components
from gearshift.llm.sampling import hashed_rows
from gearshift.session import checkpoint_base, ship_package

LEAF, CHILDREN = 256, 32
#: Vectors of one cell compared in one task, on either side.
HOME, VISIT = 16_384, 32_768
#: Most top cells, and the fewest vectors that a cell should have on average.
CENTRES, SMALL_CELL = 4096, 2048
LINKS = "id long, links long, near long"


class Node:
    """Members of one ball of a cover tree and the balls of half the radius that cover them."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, level: float = 2.0):
        self.rows, self.centre = rows, points[rows[0]]
        away = np.sqrt(np.maximum(0, 2 - 2 * (points[rows] @ self.centre)))
        self.radius, self.children = float(away.max()) + 1e-3, []
        if len(rows) > LEAF:
            while level / 2 > self.radius:
                level /= 2
            self._split(points, rows, level / 2)

    def _split(self, points: np.ndarray, rows: np.ndarray, radius: float) -> None:
        parts = []
        while len(rows):
            if len(parts) == CHILDREN or radius < 1e-3:
                return
            inside = 2 - 2 * (points[rows] @ points[rows[0]]) <= radius * radius
            inside[0] = True
            parts.append(rows[inside])
            rows = rows[~inside]
        self.children = [Node(points, part, radius) for part in parts]


def near_nodes(a: Node, b: Node, bound: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Leaf pairs that may hold members within ``bound`` of each other."""
    stack = [(a, b)]
    while stack:
        a, b = stack.pop()
        if np.linalg.norm(a.centre - b.centre) > a.radius + b.radius + bound:
            continue
        if not a.children and not b.children:
            yield a.rows, b.rows
        elif not b.children or (a.children and a.radius >= b.radius):
            stack += [(child, b) for child in a.children]
        else:
            stack += [(a, child) for child in b.children]


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked members one label, the smallest."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while (label[label] != label).any():
            label = label[label]


def _unit(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    rows = pa.concat_arrays(rows.chunks) if isinstance(rows, pa.ChunkedArray) else rows
    values = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _links(home: pa.Table, visit: pa.Table, cosine: float) -> pa.Table:
    """Weighted link counts of the home side, and a forest that joins what is linked."""
    ids = np.concatenate([home["id"].to_numpy(), visit["id"].to_numpy()])
    n = home.num_rows
    links, label = np.zeros(n, np.int64), np.arange(len(ids))
    if n and visit.num_rows:
        a, b = _unit(home["vector"]), _unit(visit["vector"])
        a32, b32, weight = a.astype(np.float32), b.astype(np.float32), visit["copies"].to_numpy()
        bound = float(np.sqrt(2 - 2 * cosine))
        for rows, others in near_nodes(Node(a32, np.arange(n)), Node(b32, np.arange(len(b))), bound):
            side = b32[others].T
            for k in range(0, len(rows), 256):
                part = rows[k:k + 256]
                i, j = np.nonzero(a32[part] @ side >= cosine - 1e-4)
                i, j = part[i], others[j]
                keep = ids[i] != ids[n + j]
                i, j = i[keep], j[keep]
                close = np.concatenate([np.einsum("ij,ij->i", a[i[s:s + 65536]], b[j[s:s + 65536]]) >= cosine
                                        for s in range(0, len(i), 65536)] or [np.zeros(0, bool)])
                i, j = i[close], j[close]
                links += np.bincount(i, weights=weight[j], minlength=n).astype(np.int64)
                label = _merge(label, i, n + j)
    joined = np.flatnonzero(label[n:] != np.arange(n, len(ids))) + n
    return pa.table({
        "id": np.concatenate([ids[:n], ids[joined]]),
        "links": np.concatenate([links, np.zeros(len(joined), np.int64)]),
        "near": np.concatenate([ids[label[:n]], ids[label[joined]]])})


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Per vec_id: n_links, component_id (smallest linked vec_id) and kept (it is that vector).

    ``vectors`` has vec_id and embedding, all of one length.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_base(spark)
    usable = F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    keyed = vectors.select("vec_id", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    keyed = keyed.select("vec_id", "embedding", F.when(F.col("usable"), F.struct(
        F.xxhash64("embedding").alias("a"), F.hash("embedding").alias("b"))).alias("same"))
    groups = (keyed.where("same is not null").groupBy("same")
              .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint())
    single = (keyed.join(groups.select(F.col("id").alias("vec_id"), "copies"), "vec_id").where("same is not null")
              .dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "copies")
              .checkpoint())

    links = _cell_links(single, cosine).checkpoint()
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links.select(F.col("id").alias("a"), F.col("near").alias("b")))
    classes = (groups.join(counted, "id", "left").join(components, "id", "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "same").join(classes, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def reach(points: np.ndarray, centres: np.ndarray, bound: float) -> tuple[np.ndarray, np.ndarray]:
    """Distances to all centres, and whether a centre's cell may hold a partner within ``bound``.

    A partner in another cell lies beyond the plane halfway between both centres,
    so a vector that is further than the bound from that plane has none there.
    """
    away = np.sqrt(np.maximum(0, 2 - 2 * (points @ centres.T)))
    home = away.argmin(axis=1)
    apart = np.sqrt(np.maximum(1e-12, 2 - 2 * (centres @ centres.T)))[home]
    return away, (away**2 - away.min(axis=1)[:, None]**2) / (2 * apart) <= bound + 1e-5


def top_level(sample: np.ndarray, total: int, bound: float) -> np.ndarray:
    """Centres of the top cells: as many as move the fewest rows between tasks, judged on the sample.

    Clustered vectors get many small cells and visit few of them.  Where nothing can be told
    apart every vector visits all cells, and few large ones are best.
    """
    best, chosen, count = np.inf, sample[:1], 1
    while count <= min(len(sample), -(-total // SMALL_CELL)):
        visits = reach(sample[-1024:], sample[:count], bound)[1].sum(axis=1).mean()
        moved = visits * -(-total // (count * HOME)) + np.ceil(visits * total / count / VISIT)
        if moved <= 1.05 * best:
            best, chosen = min(best, moved), sample[:count]
        count *= 2
    return chosen


def _cell_links(single: DataFrame, cosine: float) -> DataFrame:
    """Links of every vector with all others, cell by cell."""
    spark = single.sparkSession
    total = single.count()
    if total == 0:
        return spark.createDataFrame([], LINKS)
    bound = float(np.sqrt(2 - 2 * cosine))
    some = hashed_rows(single, "id", CENTRES).orderBy(F.xxhash64("id"), "id").select("vector").toArrow()
    centres = top_level(_unit(some["vector"]), total, bound)

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                yield part, *reach(_unit(pa.chunked_array([part["vector"]])), centres, bound)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        radius, homes, visitors = np.full(len(centres), -1.0), np.zeros(len(centres), int), np.zeros(len(centres), int)
        for _, away, near in slices(batches):
            home = away.argmin(axis=1)
            np.maximum.at(radius, home, away.min(axis=1))
            homes += np.bincount(home, minlength=len(centres))
            visitors += near.sum(axis=0)
        yield pa.record_batch({"cell": np.arange(len(centres)), "radius": radius, "homes": homes, "visitors": visitors})

    cells = single.mapInArrow(measure, "cell long, radius double, homes long, visitors long").groupBy("cell").agg(
        F.max("radius").alias("radius"), F.sum("homes").alias("homes"), F.sum("visitors").alias("visitors")).orderBy("cell").toPandas()
    radius = cells["radius"].to_numpy()
    parts, visits = (np.maximum(1, -(-cells[c].to_numpy() // size)) for c, size in (("homes", HOME), ("visitors", VISIT)))

    def copied(row: np.ndarray, cell: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row and cell once for each of its cell's ``times``, with the number of the copy."""
        n = times[cell]
        return np.repeat(row, n), np.repeat(cell, n), np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)

    def deal(batches: Iterator[pa.RecordBatch], visiting: bool) -> Iterator[pa.RecordBatch]:
        """A home row goes to one part of its cell for every group of visitors, a visitor to every part of its cells."""
        for batch, away, near in slices(batches):
            spread = (batch["id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            if visiting:
                row, cell, part = copied(*np.nonzero(near & (away <= radius + bound + 1e-6)), parts)
                visit = spread[row].astype(np.int64) % visits[cell]
            else:
                row, cell, visit = copied(np.arange(batch.num_rows), away.argmin(axis=1), visits)
                part = (spread[row] >> np.uint64(12)).astype(np.int64) % parts[cell]
            for k in range(0, len(row), 8192):
                s = slice(k, k + 8192)
                taken = batch.take(pa.array(row[s]))
                yield pa.record_batch({"cell": cell[s], "part": part[s], "visit": visit[s], "id": taken["id"],
                                       "vector": taken["vector"], "copies": taken["copies"]})

    kind = f"cell long, part long, visit long, id long, vector {single.schema['vector'].dataType.simpleString()}, copies long"
    home = single.mapInArrow(lambda batches: deal(batches, False), kind)
    visitors = single.mapInArrow(lambda batches: deal(batches, True), kind)
    keys = ["cell", "part", "visit"]
    return home.groupBy(*keys).cogroup(visitors.groupBy(*keys)).applyInArrow(
        lambda a, b: _links(a, b, cosine), LINKS)
