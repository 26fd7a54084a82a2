"""Similarity join of documents by the Jaccard index of their word n-grams.

1. An exchange of fingerprints tells every document which of its n-grams
   occur elsewhere.  A document with less than the threshold share of such
   n-grams cannot have a partner and leaves.
   A home reports up to 255 occurrences of an n-gram; the total only ranks
   n-grams by rarity, and all documents see the same one.  The exchange uses
   short fingerprints: an n-gram may wrongly count as shared, which costs a
   little work, but every shared one is found.
2. Documents with the same n-gram sets become one node.
3. Two sets that reach the threshold share an n-gram among the first
   ``n - ceil(t n) + 1`` of each, whatever the order.  Rare n-grams come
   first, so common passages do not bring strangers together.  Nodes with
   such an n-gram in common form candidate clusters.
4. Inside a cluster a blocked product of the node by n-gram incidence matrix
   accumulates the overlap counts of all pairs, and pairs below the overlap
   that their sizes demand are discarded.  A large cluster is split into
   blocks; each block meets the cluster's leader, and only the nodes not
   connected to the leader visit the other blocks.
5. Links are united into components.

Fingerprints have 58 bits beside their rarity class; sets are compared by
fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import read_table, ship_package
from . import key_exchange as kx
from .components import components, spanning_links
from .tables import stored
from .text_blocks import Runs, blocks, run_starts, word_hashes

BLOCK_NODES = 800
SLAB = 2048
LINKS = "u long, v long"


def _shingle_sets(texts: list, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (n-gram fingerprint, text index), ascending; a shorter text is one n-gram."""
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in blocks(texts):
        h, offsets = word_hashes(texts[a:b], lower=True)
        runs, n = Runs(h), np.diff(offsets)
        start, owner = run_starts(offsets, width)
        short = np.flatnonzero((n > 0) & (n < width))
        keys += [runs.of(start, width), runs.of(offsets[short], n[short])]
        owners += [owner + a, short + a]
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
    return keys[new], owners[new]


def _counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and length of each run of equal keys."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return first, np.diff(np.append(first, len(keys)))


def _shared_sets(docs: DataFrame, key: str, text: str, width: int, percent: int) -> DataFrame:
    """doc_id, n_shingles and, where a partner is possible, the shared n-grams, rarest first."""
    n_homes, buckets = kx.group_counts(docs, text)
    homes = kx.at_home(docs, key, text, n_homes)

    def send(table: pa.Table) -> pa.Table:
        keys, _ = _shingle_sets(table["text"].to_pylist(), width)
        keys = np.sort(kx.shortened(keys, buckets))
        first, n = _counts(keys)
        return kx.pack(table["home"][0].as_py(), keys[first], np.minimum(n, 255).astype(np.uint8), buckets)

    def answer(table: pa.Table) -> pa.Table:
        home, keys, n = kx.unpack(table, "home", np.uint8, buckets)
        order = np.argsort(keys, kind="stable")
        home, keys, n = home[order], keys[order], n[order]
        first, runs = _counts(keys)
        total = np.repeat(np.add.reduceat(n.astype(np.int64), first), runs) if len(keys) else n
        shared = total > 1
        return kx.reply(table["bucket"][0].as_py(), home[shared], keys[shared],
                        np.log2(total[shared]).astype(np.uint8), buckets)

    def keep(table: pa.Table, replies: pa.Table) -> pa.Table:
        texts = table["text"].to_pylist()
        keys, owner = _shingle_sets(texts, width)
        n = np.bincount(owner, minlength=len(texts))
        first, runs = _counts(keys)
        rarity = np.repeat(kx.look_up(kx.shortened(keys[first], buckets), replies, np.uint8, 0, buckets), runs)
        common = np.bincount(owner[rarity > 0], minlength=len(texts))
        possible = (n > 0) & (100 * common >= percent * n)
        stay = possible[owner] & (rarity > 0)
        tokens = (rarity[stay].astype(np.uint64) << np.uint64(58)) | (keys[stay] >> np.uint64(6))
        owner = owner[stay]
        order = np.lexsort((tokens, owner))
        parts = np.split(tokens[order], np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])
        return pa.table({"doc_id": table["doc_id"], "n_shingles": pa.array(n, pa.int64()),
                         "shared": pa.array([p.tobytes() if ok else None for p, ok in zip(parts, possible)],
                                            pa.binary())})

    sent = homes.groupBy("home").applyInArrow(send, kx.SENT)
    replies = sent.groupBy("bucket").applyInArrow(answer, kx.REPLY)
    return homes.groupBy("home").cogroup(replies.groupBy("to_home")).applyInArrow(
        keep, "doc_id long, n_shingles long, shared binary")


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Numbers of common elements of all pairs of sets: the incidence product, slab by slab of columns."""
    size_a = [len(x) for x in a]
    every = np.concatenate([*a, *b])
    _, column, n = np.unique(every, return_inverse=True, return_counts=True)
    useful = n > 1
    number = np.cumsum(useful) - 1
    row = np.repeat(np.arange(len(a) + len(b)), [*size_a, *[len(x) for x in b]])
    held = useful[column]
    row, column = row[held], number[column[held]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(a), len(b)), dtype=np.float32)
    for low in range(0, int(useful.sum()), SLAB):
        i, j = np.searchsorted(column, [low, low + SLAB])
        slab = np.zeros((len(a) + len(b), min(SLAB, int(useful.sum()) - low)), dtype=np.float32)
        slab[row[i:j], column[i:j] - low] = 1
        total += slab[:len(a)] @ slab[len(a):].T
    return total.astype(np.int64)


def _links(percent: int):
    """Grouped function: links inside a block, or between its visitors and residents."""

    def product(table: pa.Table) -> pa.Table:
        node = np.asarray(table["node"].to_pylist(), dtype=np.int64)
        n = np.asarray(table["n"].to_pylist(), dtype=np.int64)
        visitor = np.asarray(table["visitor"].to_pylist(), dtype=bool)
        cluster = np.asarray(table["cluster"].to_pylist(), dtype=np.int64)
        sets = [np.frombuffer(s, dtype=np.uint64) for s in table["shared"].to_pylist()]
        us, vs = [], []
        order = np.lexsort((visitor, cluster))
        for rows in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            residents = rows[~visitor[rows]]
            if len(rows) < 2 or not len(residents):
                continue
            for low in range(0, len(rows), BLOCK_NODES):
                left = rows[low:low + BLOCK_NODES]
                both = overlaps([sets[i] for i in left], [sets[i] for i in residents])
                close = (100 + percent) * both >= percent * (n[left][:, None] + n[residents][None, :])
                x, y = np.nonzero(close)
                us.append(left[x])
                vs.append(residents[y])
        if us:
            u, v = spanning_links(np.concatenate(us), np.concatenate(vs), len(node))
        else:
            u = v = np.zeros(0, dtype=np.int64)
        return pa.table({"u": pa.array(node[u], pa.int64()), "v": pa.array(node[v], pa.int64())})

    return product


def _cluster_links(nodes: DataFrame, percent: int) -> DataFrame:
    """All links between nodes (node, n, shared), up to links that connect nothing new."""
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.octet_length("shared") / 8)

    def first_tokens(batches):
        for batch in batches:
            take = [int(t) for t in batch["take"].to_pylist()]
            sets = [np.frombuffer(s, dtype=np.int64, count=t) for s, t in zip(batch["shared"].to_pylist(), take)]
            yield pa.RecordBatch.from_pydict({
                "node": pa.array(np.repeat(np.asarray(batch["node"].to_pylist(), dtype=np.int64), take), pa.int64()),
                "token": pa.array(np.concatenate([np.zeros(0, np.int64), *sets]), pa.int64())})

    posts = nodes.select("node", "shared", prefix.cast("long").alias("take")).where("take > 0").mapInArrow(
        first_tokens, "node long, token long")
    leaders = posts.groupBy("token").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("m")).where(
        "m > 1").drop("m")
    near = components(posts.join(leaders, "token").select("node", "leader"), "node", "leader")
    sizes = near.groupBy("component").agg(F.count(F.lit(1)).alias("m"))
    near = stored(near.join(sizes, "component").withColumn("parts", F.ceil(F.col("m") / BLOCK_NODES)), "clusters")
    few = max(1, near.sparkSession.sparkContext.defaultParallelism * 4)
    # Small clusters share groups; a large one has a group for each of its blocks.
    placed = nodes.join(near, "node").select(
        "node", "n", "shared", F.col("component").alias("cluster"), "parts",
        F.pmod(F.xxhash64("node"), F.col("parts")).alias("part"))
    group = F.when(F.col("parts") > 1, F.xxhash64("cluster", "part")).otherwise(
        F.pmod(F.xxhash64("cluster"), F.lit(few)))
    columns = ["node", "n", "shared", "cluster", "visitor"]

    def visits(rows: DataFrame) -> DataFrame:
        return rows.withColumn("own", F.col("part")).withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("part != own").withColumn(
                "visitor", F.lit(True)).select(*columns, group.alias("group"))

    def run(rows: DataFrame) -> DataFrame:
        return rows.groupBy("group").applyInArrow(_links(percent), LINKS)

    residents = placed.withColumn("visitor", F.lit(False)).select(*columns, group.alias("group"))
    large = placed.where("parts > 1")
    inside = stored(run(residents.union(visits(large.where("node = cluster")))), "block-links")
    if near.where("parts > 1").isEmpty():
        return inside
    joined = components(inside, "u", "v").withColumnRenamed("component", "joined")
    apart = large.join(joined, "node", "left").where(~F.col("joined").eqNullSafe(F.col("cluster"))).drop("joined")
    touched = placed.where("parts > 1").withColumn("visitor", F.lit(False)).select(*columns, group.alias("group"))
    return inside.union(run(touched.union(visits(apart))))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                      percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    Words are compared with A-Z in lower case.  Two rows link when their
    n-gram sets overlap by at least ``percent`` of their union; component_id
    is the smallest id reachable by links.  A null, empty or blank text has
    no n-grams and no links; a text of fewer than ``width`` words is one
    n-gram; rows with a null id take part, and stay null if no id is reached.
    """
    ship_package(docs.sparkSession)
    sets = stored(_shared_sets(docs, key, text, width, percent), "shingle-sets")
    s = F.octet_length("shared") / 8
    # Equal shared parts and sizes: such rows link with each other and with the same others.
    equal = (100 + percent) * s >= percent * 2 * F.col("n_shingles")
    placed = sets.where("shared is not null").withColumn("node", F.when(
        equal, F.xxhash64("n_shingles", "shared")).otherwise(F.xxhash64("doc_id", "n_shingles", "shared")))
    nodes = stored(placed.groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("shared").alias("shared"),
                                              F.min("doc_id").alias("least")), "nodes")
    parts = components(_cluster_links(nodes.drop("least"), percent), "u", "v")
    named = nodes.select("node", "least").join(parts, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_node = named.join(least, "component").select("node", "component_id")
    linked = placed.select("doc_id", "n_shingles", "node").join(by_node, "node").select(
        "doc_id", "n_shingles", "component_id")
    return sets.where("shared is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")).union(
        linked)


def shingle_components(spark, base: str) -> DataFrame:
    """Groups of documents that are copies or near copies by their five-word shingles."""
    return similar_documents(read_table(spark, base, "documents"))
