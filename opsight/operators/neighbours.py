"""Nearest neighbours by partition, and synthetic rows placed between them.

Rows are dealt to the cells of about sqrt(n) pivots.  A row first meets the
rows of its own cell, which bounds how far its neighbours can be; it then
visits only the cells whose rows can lie within that bound.  The result is
exact.  Equal rows count as one point that stands for as many of them as a row
can need, so copies do not fill a cell.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .models import key_bucket, standardize
from .tables import number_rows

FOUND = "row long, neighbour long, distance double"
BLOCK = 2048


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(column.to_pylist(), dtype=np.float64)


def _nearest(ids: np.ndarray, points: np.ndarray, others: np.ndarray, places: np.ndarray, k: int) -> pa.Table:
    """The k nearest of ``others`` for each id, itself left out."""
    rows, near, far = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    for low in range(0, len(ids) if len(others) else 0, BLOCK):
        part = slice(low, low + BLOCK)
        d = np.sqrt(sum((p[part, None] - q[None, :]) ** 2 for p, q in zip(points.T, places.T)))
        d[ids[part][:, None] == others[None, :]] = np.inf
        best = np.argsort(d, axis=1, kind="stable")[:, :k]
        kept = np.take_along_axis(d, best, 1)
        rows.append(np.repeat(ids[part], best.shape[1]))
        near.append(others[best].ravel())
        far.append(kept.ravel())
    rows, near, far = np.concatenate(rows), np.concatenate(near), np.concatenate(far)
    real = np.isfinite(far)
    return pa.table({"row": rows[real], "neighbour": near[real], "distance": far[real]})


def nearest_neighbours(df: DataFrame, key: str, columns: Sequence[str], k: int, seed: int = 42) -> DataFrame:
    """(row, neighbour, distance, rank) of the k nearest other rows of each row by Euclidean distance.

    ``key`` is a unique long; the columns hold no NULL.  With k rows or fewer,
    every other row is a neighbour.  Ties go to the smaller key among the rows
    that stand for their point.
    """
    point = F.array(*[F.col(c).cast("double") for c in columns])
    rows = df.select(F.col(key).cast("long").alias("row"), point.alias("point"))
    n = rows.count()
    pivots = np.asarray([r[0] for r in rows.select("point").distinct().orderBy(F.xxhash64(F.lit(seed), "point")).limit(
        max(1, math.isqrt(n))).collect()])

    def place(batches):
        for batch in batches:
            points = _matrix(batch["point"])
            d = np.stack([((points - p) ** 2).sum(1) for p in pivots], axis=1)
            cell = d.argmin(1)
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "point": batch["point"], "cell": pa.array(cell, pa.int32()),
                                              "away": np.sqrt(d[np.arange(len(d)), cell])})

    placed = rows.mapInArrow(place, "row long, point array<double>, cell int, away double").persist()
    reach = {r.cell: r.reach for r in placed.groupBy("cell").agg(F.max("away").alias("reach")).collect()}
    one_of_many = F.row_number().over(Window.partitionBy("cell", "point").orderBy("row"))
    residents = placed.withColumn("copy", one_of_many).where(F.col("copy") <= k + 1).select(
        *[F.col(c).alias(c) for c in ("cell", "row", "point")])

    def compare(visitors: pa.Table, there: pa.Table) -> pa.Table:
        return _nearest(np.asarray(visitors["row"]), _matrix(visitors["point"]), np.asarray(there["row"]), _matrix(there["point"]), k)

    def meet(visitors: DataFrame) -> DataFrame:
        return visitors.groupBy("cell").cogroup(residents.groupBy("cell")).applyInArrow(compare, FOUND)

    first = meet(placed.select("cell", "row", "point")).persist()
    bounds = first.groupBy("row").agg(F.when(F.count(F.lit(1)) >= k, F.max("distance")).alias("bound"))
    cells = sorted(reach)
    radius = np.asarray([reach[c] for c in cells])

    def visit(batches):
        for batch in batches:
            points, own = _matrix(batch["point"]), np.asarray(batch["cell"])
            bound = np.asarray([np.inf if b is None else b for b in batch["bound"].to_pylist()])
            far = np.stack([np.sqrt(((points - pivots[c]) ** 2).sum(1)) for c in cells], axis=1) if len(points) else np.zeros((0, len(cells)))
            i, j = np.nonzero((far - radius[None, :] <= bound[:, None] * (1 + 1e-9)) & (np.asarray(cells)[None, :] != own[:, None]))
            yield pa.RecordBatch.from_pydict({"cell": pa.array(np.asarray(cells, dtype=np.int32)[j]), "row": batch["row"].take(pa.array(i)),
                                              "point": batch["point"].take(pa.array(i))})

    visits = placed.join(bounds, "row", "left").select("row", "point", "cell", "bound").mapInArrow(
        visit, "cell int, row long, point array<double>")
    rank = F.row_number().over(Window.partitionBy("row").orderBy("distance", "neighbour"))
    return first.union(meet(visits)).withColumn("rank", rank).where(F.col("rank") <= k)


def synthetic_rows(df: DataFrame, key: str, columns: Sequence[str], label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """New rows of the smaller class (``label`` 1), as many as it needs to equal the other.

    Each lies on the line between a row of the class and one of its ``k`` nearest
    neighbours by standardised ``columns``: base + share x (neighbour - base) in
    every column.  Bases are used evenly; neighbours and shares follow a seeded
    hash.  NULLs become the column's mean over all rows.  The result is empty
    when the class is large enough or has fewer than two rows.
    """
    means = df.agg(*[F.avg(c).alias(c) for c in columns]).first().asDict()
    df = df.select(key, label, *[F.coalesce(F.col(c).cast("double"), F.lit(means[c]), F.lit(0.0)).alias(c) for c in columns])
    small, large = df.agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) != 1)).first()
    scaled, _ = standardize(df, columns, fill=None)
    few = scaled.where(F.col(label) == 1)
    needed = large - small if small >= 2 else 0
    if needed <= 0:
        few, needed = few.limit(0), 0
    drawn = number_rows(few.select(F.col(key).alias("base_id"), key_bucket(key, seed).alias("__order")), ["__order", "base_id"], "__n")
    copies = F.expr(f"{needed} div {max(small, 1)} + if(__n <= {needed % max(small, 1)}, 1, 0)")
    drawn = drawn.where(copies > 0).select("base_id", F.explode(F.sequence(F.lit(0), copies.cast("int") - 1)).alias("__turn"), "__n").select(
        "base_id", (F.col("__turn") * small + F.col("__n")).cast("long").alias("synthetic_id"))
    near = nearest_neighbours(few, key, [f"z_{c}" for c in columns], k, seed) if needed else None
    if near is None:
        near = df.limit(0).select(F.col(key).alias("row"), F.col(key).alias("neighbour"), F.lit(1).alias("rank"))
    choice = (F.pmod(F.xxhash64(F.lit(seed), "synthetic_id"), F.lit(min(k, max(small - 1, 1)))) + 1).alias("rank")
    share = (F.pmod(F.xxhash64(F.lit(seed + 1), "synthetic_id"), F.lit(1 << 30)) / float(1 << 30)).alias("share")
    placed = drawn.select("*", choice, share).join(near.select(
        F.col("row").alias("base_id"), F.col("neighbour").alias("neighbour_id"), "rank"), ["base_id", "rank"])
    ends = [df.where(F.col(label) == 1).select(F.col(key).alias(f"{end}_id"), F.struct(*columns).alias(end)) for end in ("base", "neighbour")]
    return placed.join(ends[0], "base_id").join(ends[1], "neighbour_id").select(
        "synthetic_id", "base_id", "neighbour_id", "share",
        *[(F.col(f"base.{c}") + F.col("share") * (F.col(f"neighbour.{c}") - F.col(f"base.{c}"))).alias(c) for c in columns])
