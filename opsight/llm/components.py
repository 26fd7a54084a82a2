"""Connected components of links held in a table.

Alternates two steps until no link changes: every node passes the smallest
node it knows to its larger neighbours, then to its smaller ones.  Each
step is one grouped minimum and one join, the number of links never grows,
and the number of rounds grows with the logarithm of the component size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _tell(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def components(links: DataFrame, u: str, v: str) -> DataFrame:
    """(node, component) of every node that has a link to another; component: the smallest node.

    Null ends, loops and repeated links are ignored.
    """
    links = stored(links.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where(
        F.col(u).isNotNull() & F.col(v).isNotNull() & (F.col(u) != F.col(v))).distinct(), "links")
    before = _tell(links)
    while before[0]:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u")
        links = stored(smaller.select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias(
                "link")).select("link.*").where("u != v").distinct(), "links")
        now = _tell(links)
        if now == before:
            break
        before = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v"), F.col("v")).distinct())


def spanning_links(u: np.ndarray, v: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At most n - 1 of the links between nodes 0..n-1 that connect the same nodes.

    Labels fall to the smallest node reached; each round halves the chains.
    """
    label = np.arange(n)
    while True:
        least = label.copy()
        np.minimum.at(least, label[u], label[v])
        np.minimum.at(least, label[v], label[u])
        while (least[least] != least).any():
            least = least[least]
        now = least[label]
        if (now == label).all():
            break
        label = now
    node = np.flatnonzero(label != np.arange(n))
    return node, label[node]
