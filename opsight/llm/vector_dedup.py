"""Near-duplicate vectors by cosine similarity.

Equal vectors first become one node.  Nodes are spread over shards of a few
megabytes, each with a navigable small-world graph, and of any two shards one
is searched for partners of the other's nodes.  After building, a shard audits
itself: the beam doubles until a search finds what an exact comparison finds
for a set of its own vectors.  A node whose beam comes back full of partners is
compared with the whole shard instead, so a large group loses no link.
Similarities close to the threshold are computed again in double precision.

Graphs are stored as one row for each node, and found pairs are counted in
blocks, so the memory of a task depends neither on the number of vectors nor on
the size of a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import read_table, ship_package
from .components import components, spanning_links
from .small_world import DEGREE, SmallWorld, build
from .tables import stored

SHARDS = 8
SHARD_BYTES = 32 << 20
SEEN_BYTES = 32 << 20
BLOCK_PAIRS = 1 << 22
CLOSE = 1e-4
AUDITED = 128
RECALL = 0.99


class Vectors:
    """Rows of a column of lists: as given, and as unit vectors in single or double precision."""

    def __init__(self, column: pa.ChunkedArray):
        flat = column.combine_chunks()
        self.given = flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)
        self.short = np.empty(self.given.shape, dtype=np.float32)
        for low in range(0, len(self.given), 4096):
            self.short[low:low + 4096] = self.exact(slice(low, low + 4096))

    def exact(self, rows) -> np.ndarray:
        x = self.given[rows].astype(np.float64)
        x /= np.abs(x).max(axis=1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)


def _checked(q: Vectors, held: Vectors, x: np.ndarray, y: np.ndarray, near: np.ndarray, least: float) -> tuple:
    """Those of the pairs whose cosine in double precision is at least ``least``."""
    keep = near >= least
    close = np.flatnonzero(np.abs(near - least) < CLOSE)
    for low in range(0, len(close), 1 << 14):
        some = close[low:low + (1 << 14)]
        keep[some] = np.einsum("pd,pd->p", q.exact(x[some]), held.exact(y[some])) >= least
    return x[keep], y[keep]


def _pairs(world: SmallWorld, held: Vectors, q: Vectors, rows: np.ndarray, width: int, least: float) -> Iterator[tuple]:
    """(query, node) of all pairs found with a cosine of at least ``least``, at most about BLOCK_PAIRS at a time."""
    n = len(held.short)
    step, whole = max(64, SEEN_BYTES // n), max(1, BLOCK_PAIRS // n)
    for low in range(0, len(rows), step):
        some = rows[low:low + step]
        ids, near = world.search(q.short[some], min(width, n))
        full = near[:, -1] >= least - CLOSE
        x, y = np.nonzero((near >= least - CLOSE) & ~full[:, None])
        yield _checked(q, held, some[x], ids[x, y], near[x, y], least)
        full = some[full]
        for start in range(0, len(full), whole):
            block = full[start:start + whole]
            near = q.short[block] @ held.short.T
            x, y = np.nonzero(near >= least - CLOSE)
            yield _checked(q, held, block[x], y, near[x, y], least)


def _audited_width(world: SmallWorld, held: Vectors, least: float) -> int:
    """Smallest tried beam that finds RECALL of the true partners, itself included, of some vectors."""
    n, width = len(held.short), 16
    some = np.linspace(0, n - 1, min(AUDITED, n)).astype(int)
    true = sum(int((held.exact(some) @ held.exact(slice(low, low + 4096)).T >= least).sum()) for low in range(0, n, 4096))
    while width < n and sum(len(x) for x, _ in _pairs(world, held, held, some, width, least)) < RECALL * true:
        width *= 2
    return width


def _graph_rows(world: SmallWorld) -> pa.ListArray:
    """Neighbours of each node in all layers that hold it, the full graph first."""
    layers = world.graphs[::-1]
    held = sum((np.arange(len(layers[0])) < len(g)).astype(np.int32) for g in layers)
    ends = np.concatenate([[0], np.cumsum(held)])
    flat = np.empty((ends[-1], layers[0].shape[1]), dtype=np.int32)
    for i, g in enumerate(layers):
        flat[ends[:len(g)] + i] = g
    return pa.ListArray.from_arrays(pa.array(ends * flat.shape[1], pa.int32()), pa.array(flat.ravel()))


def _world(vectors: np.ndarray, rows: pa.ChunkedArray) -> SmallWorld:
    """The graph whose rows ``_graph_rows`` made."""
    rows = rows.combine_chunks()
    flat = rows.flatten().to_numpy().reshape(-1, DEGREE)
    held = np.diff(rows.offsets.to_numpy()) // DEGREE
    first = np.cumsum(held) - held
    return SmallWorld(vectors, [flat[first[held > i] + i] for i in range(held.max())][::-1])


class _Links:
    """Numbers of links and a spanning set of them, from blocks of pairs."""

    def __init__(self, copies: np.ndarray):
        self.copies, self.n = copies, np.zeros(len(copies), dtype=np.int64)
        self.u, self.v, self.new = np.zeros(0, np.int64), np.zeros(0, np.int64), []

    def add(self, x: np.ndarray, y: np.ndarray, both: bool) -> None:
        self.n += np.bincount(x, weights=self.copies[y], minlength=len(self.n)).astype(np.int64)
        if both:
            self.n += np.bincount(y, weights=self.copies[x], minlength=len(self.n)).astype(np.int64)
        self.new.append((x, y))
        if sum(len(x) for x, _ in self.new) >= BLOCK_PAIRS:
            self.spanning()

    def spanning(self) -> tuple[np.ndarray, np.ndarray]:
        x, y = (np.concatenate([old, *[pair[i] for pair in self.new]]) for i, old in enumerate((self.u, self.v)))
        self.u, self.v = spanning_links(x, y, len(self.n))
        self.new = []
        return self.u, self.v


def _asks(one, other):
    """Whether the nodes of one shard are looked up in another: true for just one order of any two shards."""
    return (one != other) & ((other > one) == ((one + other) % 2 == 0))


def similar_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row.

    Rows link when their cosine is at least ``least``.  A vector that is null,
    empty, zero or holds a null or non-finite number links with nothing, and
    vectors of different lengths are not compared.  Repeated rows count as
    vectors of their own.  component_id is the smallest id reachable by links.
    """
    ship_package(rows.sparkSession)
    number = "float" if rows.select(vector).schema[0].dataType.simpleString() == "array<float>" else "double"
    given = rows.select(F.col(key).alias("vec_id"), F.col(vector).cast(f"array<{number}>").alias("v"))
    usable = F.coalesce((F.size("v") > 0) & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (
        F.abs(x) == float("inf"))) & F.exists("v", lambda x: x != 0), F.lit(False))
    given = stored(given.withColumn("node", F.when(usable, F.xxhash64("v"))), "vectors")
    nodes = given.where("node is not null").groupBy("node").agg(
        F.first("v").alias("v"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"))
    nodes = stored(nodes.withColumn("dim", F.size("v")), "vector-nodes")
    size = nodes.agg(F.sum(F.col("dim").cast("long") * (4 if number == "float" else 8) + 4 * DEGREE + 16)).first()[0] or 0
    shards = max(SHARDS, math.ceil(size / SHARD_BYTES))
    graph = f"dim int, shard int, node long, copies long, v array<{number}>, place int, width int, near array<int>"

    def index(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.argsort(table["node"].to_numpy())))
        held = Vectors(table["v"])
        world = build(held.short)
        width = _audited_width(world, held, least)
        table = table.append_column("place", pa.array(np.arange(len(table)), pa.int32()))
        return table.append_column("width", pa.array(np.full(len(table), width), pa.int32())).append_column(
            "near", _graph_rows(world))

    def search(queries: pa.Table, held: pa.Table) -> pa.Table:
        own = held["part"][0].as_py() == held["shard"][0].as_py() if len(held) else False
        if not len(held) or not (own or len(queries)):
            return pa.table({c: pa.array([], pa.int64()) for c in ("u", "v", "n")})
        held = held.take(pa.array(np.argsort(held["place"].to_numpy())))
        vectors, n = Vectors(held["v"]), len(held)
        world = _world(vectors.short, held["near"])
        asked = vectors if own else Vectors(queries["v"])
        every = [held["node"].to_numpy()] if own else [held["node"].to_numpy(), queries["node"].to_numpy()]
        copies = [held["copies"].to_numpy()] if own else [held["copies"].to_numpy(), queries["copies"].to_numpy()]
        every, links = np.concatenate(every), _Links(np.concatenate(copies))
        for x, y in _pairs(world, vectors, asked, np.arange(len(asked.short)), held["width"][0].as_py(), least):
            if own:
                x, y = x[x != y], y[x != y]
            links.add(x if own else x + n, y, both=not own)
        u, v = links.spanning()
        some = np.flatnonzero(links.n)
        return pa.table({"u": np.concatenate([every[u], every[some]]), "v": np.concatenate([every[v], every[some]]),
                         "n": np.concatenate([np.zeros(len(u), np.int64), links.n[some]])})

    placed = nodes.select("dim", F.pmod(F.xxhash64(F.lit(1), "node"), F.lit(shards)).cast("int").alias("shard"), "node", "copies", "v")
    graphs = stored(placed.groupBy("dim", "shard").applyInArrow(index, graph), "vector-graphs")
    all_shards = F.sequence(F.lit(0), F.lit(shards - 1))
    queries = placed.withColumnRenamed("shard", "part").withColumn("shard", F.explode(F.filter(
        all_shards, lambda shard: _asks(F.col("part"), shard))))
    held = graphs.withColumn("part", F.explode(F.filter(
        all_shards, lambda part: (part == F.col("shard")) | _asks(part, F.col("shard")))))
    keys = ["dim", "shard", "part"]
    found = stored(queries.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(
        search, "u long, v long, n long"), "vector-links")
    counts = found.where("n > 0").groupBy(F.col("u").alias("node")).agg(F.sum("n").alias("n"))
    named = nodes.select("node", "copies", "least").join(counts, "node", "left").join(
        components(found.where("n = 0"), "u", "v"), "node", "left").withColumn(
            "component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_node = named.join(smallest, "component").select(
        "node", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = given.where("node is not null").select("vec_id", "node").join(by_node, "node").select(
        "vec_id", "n_links", "component_id")
    alone = given.where("node is null").select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark, base: str) -> DataFrame:
    """Groups of near-identical embeddings."""
    return similar_vectors(read_table(spark, base, "embeddings"))
