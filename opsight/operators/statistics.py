"""Statistics of many columns at once: correlations, principal components, running sums and shuffled features.

Spark adds up the moments; the driver sees matrices whose size depends on the
number of columns only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .tables import number_rows


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(measure, other_measure, rows, r) for every ordered pair of varying columns, from one pass over the table.

    Rows with a NULL in any column are left out.  Constant columns, and tables
    with fewer than two rows or two varying columns, give no rows.
    """
    pairs = list(combinations(columns, 2))
    full = df.dropna(subset=list(columns))
    row = full.agg(F.count(F.lit(1)).alias("n"), *[(F.max(c) > F.min(c)).alias(f"v{i}") for i, c in enumerate(columns)],
                   *[F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)).alias(f"r{i}") for i, (a, b) in enumerate(pairs)])
    varies = {c: F.coalesce(F.col(f"v{i}"), F.lit(False)) for i, c in enumerate(columns)}
    several = sum((v.cast("int") for v in varies.values()), F.lit(0)) >= 2
    # Rounding can carry a perfect correlation past 1.
    value = {pair: F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"r{i}"))) for i, pair in enumerate(pairs)}
    cells = [F.struct(F.lit(a).alias("measure"), F.lit(b).alias("other_measure"), F.col("n").alias("rows"), (
        F.lit(1.0) if a == b else value.get((a, b), value.get((b, a)))).alias("r"), (varies[a] & varies[b] & several).alias("shown"))
        for a in columns for b in columns]
    return row.select(F.explode(F.array(*cells)).alias("c")).select("c.*").where("shown").drop("shown")


def principal_components(df: DataFrame, columns: Sequence[str], least: float = 1e-9) -> DataFrame:
    """(component, feature, explained, cumulative, loading, rank) of standardised columns.

    The loading is the correlation of a column with the component's scores, so
    a component's squared loadings add up to its share of the variance times
    the number of columns.  Constant columns are left out, as are components
    below ``least`` of all variance.  The columns hold no NULL.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    spans = df.agg(*[(F.max(c) > F.min(c)).alias(str(i)) for i, c in enumerate(columns)]).first()
    columns = [c for c, varies in zip(columns, spans) if varies]
    rows = []
    if columns:
        # Centred first, so that large values lose no digits in the products.
        means = df.agg(*[F.avg(f"`{c}`") for c in columns]).first()
        centred = df.select(*[(F.col(f"`{c}`") - F.lit(m)).alias(str(i)) for i, (c, m) in enumerate(zip(columns, means))])
        vectors = VectorAssembler(inputCols=centred.columns, outputCol="all").transform(centred)
        values, directions = np.linalg.eigh(Correlation.corr(vectors, "all").first()[0].toArray())
        order = [i for i in np.argsort(-values, kind="stable") if values[i] >= least * len(columns)]
        shares = values[order] / len(columns)
        for number, (i, share, total) in enumerate(zip(order, shares, np.cumsum(shares)), 1):
            loading = directions[:, i] * np.sqrt(values[i])
            by_size = sorted(range(len(columns)), key=lambda f: (-round(abs(loading[f]), 12), columns[f]))
            rows += [(number, columns[f], float(share), float(total), float(loading[f]), rank) for rank, f in enumerate(by_size, 1)]
    return df.sparkSession.createDataFrame(
        rows, "component int, feature string, explained double, cumulative double, loading double, rank int")


def running_sums(df: DataFrame, order: str, sums: Mapping[str, str]) -> DataFrame:
    """``df`` with a running sum of each column in ``sums`` (name: column) by ascending, distinct ``order``.

    Rows are range-partitioned; each partition sums its own rows and starts from
    the total of those before it, so no task sees them all.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(df.sparkSession)
    # Written once: both uses below must see the same partitions.
    ranged = df.repartitionByRange(n, order).withColumn("__part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("__part").agg(*[F.sum(c).alias(f"__{name}") for name, c in sums.items()]).select(
        "__part", *[F.coalesce(F.sum(f"__{name}").over(before), F.lit(0)).alias(f"__{name}") for name in sums])
    inside = Window.partitionBy("__part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.join(F.broadcast(starts), "__part").select(
        *df.columns, *[(F.sum(c).over(inside) + F.col(f"__{name}")).alias(name) for name, c in sums.items()])


def cutoff_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """(threshold, tp, fp, fn, tn, precision, recall, f1) for every distinct score as the lowest predicted positive."""
    per = df.groupBy((-F.col(score)).alias("__down")).agg(F.count_if(F.col(label) == 1).alias("__pos"), F.count_if(F.col(label) != 1).alias("__neg"))
    run = running_sums(per, "__down", {"tp": "__pos", "fp": "__neg"})
    positives, negatives = df.agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) != 1)).first()
    tp, fp = F.col("tp"), F.col("fp")
    return run.select((-F.col("__down")).alias("threshold"), tp, fp, (positives - tp).alias("fn"), (negatives - fp).alias("tn"),
                      (tp / (tp + fp)).alias("precision"), (tp / F.lit(positives) if positives else F.lit(None).cast("double")).alias("recall"),
                      F.when(tp == 0, 0.0).otherwise(2 * tp / (2 * tp + fp + positives - tp)).alias("f1"))


def shuffle_importance(test: DataFrame, key: Sequence[str], coefficients: Mapping[str, float], target: str, prediction: str,
                       shuffles: int = 10, seed: int = 42) -> DataFrame:
    """(driver, importance, deviation, rank): loss of R2 of a linear model when one driver's values are shuffled.

    Shuffle s gives every row the values of the row that a seeded hash puts in
    its place, wherever the two lie; each driver is then exchanged alone.
    """
    drivers = list(coefficients)
    turns = test.withColumn("__turn", F.explode(F.sequence(F.lit(1), F.lit(shuffles)))).withColumn(
        "__hash", F.xxhash64(F.lit(seed), "__turn", *key))
    held = number_rows(turns, list(key), "__place", by=["__turn"])
    given = number_rows(turns.select("__turn", "__hash", *key, *[F.col(d).alias(f"__{d}") for d in drivers]),
                        ["__hash", *key], "__place", by=["__turn"]).drop("__hash", *key)
    error = F.col(target) - F.col(prediction)
    lost = held.join(given, ["__turn", "__place"]).groupBy("__turn").agg(F.var_pop(target).alias("v"), F.count(F.lit(1)).alias("n"), *[
        F.sum((error - F.lit(b) * (F.col(f"__{d}") - F.col(d))) ** 2 - error ** 2).alias(d) for d, b in coefficients.items()])
    per = lost.select(F.explode(F.array(*[F.struct(F.lit(d).alias("driver"), F.when(F.col("v") > 0, F.col(d) / (
        F.col("v") * F.col("n"))).otherwise(0.0).alias("loss")) for d in drivers])).alias("x")).select("x.*")
    out = per.groupBy("driver").agg(F.avg("loss").alias("importance"), F.stddev("loss").alias("deviation"))
    return out.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "driver")).cast("int"))
