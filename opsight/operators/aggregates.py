"""Aggregates: exact quantiles without gathering a group, histograms, densities, shares, Pareto.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task.  :func:`exact_quantiles` instead counts values, range-partitions the
counts (so one large group is spread over many tasks), turns them into
global ranks with per-partition offsets, and picks the two order
statistics around each target rank, interpolating linearly as SQL's
``quantile_cont`` does.  The range-partitioned counts are checkpointed to
the session's checkpoint folder so both readers see the same partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .joins import fits_broadcast


def exact_quantiles(df: DataFrame, value: str | Column, probs: Mapping[str, float], by: Sequence[str] = (),
                    value_name: str = "__x") -> DataFrame:
    """One row per group with a column per named probability (linear interpolation).

    NULL (and NaN) values are skipped; a group without values gets no row.
    The result also carries ``__n``, the number of values in the group.
    """
    by = list(by)
    x = F.col(value) if isinstance(value, str) else value
    base = df.select(*by, x.cast("double").alias(value_name)).filter(
        F.col(value_name).isNotNull() & ~F.isnan(F.col(value_name)))
    counts = base.groupBy(*by, value_name).agg(F.count(F.lit(1)).alias("__c"))
    nparts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(nparts, *by, value_name).withColumn("__part", F.spark_partition_id())
    local_w = Window.partitionBy("__part", *by).orderBy(value_name).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("__local", F.coalesce(F.sum("__c").over(local_w), F.lit(0)))
    # Materialise once: the partition ids must be the same in both uses below.
    ensure_checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint()
    runs = ranged.groupBy("__part", *by).agg(F.sum("__c").alias("__run"))
    off_w = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("__off", F.coalesce(F.sum("__run").over(off_w), F.lit(0)))
    totals = runs.groupBy(*by).agg(F.sum("__run").alias("__n"))
    ranked = ranged.join(offsets.drop("__run"), on=["__part", *by]).withColumn(
        "__start", F.col("__off") + F.col("__local")).select(*by, value_name, "__c", "__start")

    prob_arr = F.array(*[F.struct(F.lit(k).alias("name"), F.lit(float(p)).alias("p")) for k, p in probs.items()])
    targets = totals.select(*by, "__n", F.explode(prob_arr).alias("__q")).select(
        *by, "__n", F.col("__q.name").alias("__name"),
        (F.col("__q.p") * (F.col("__n") - 1)).alias("__r"))
    targets = targets.withColumn("__lo", F.floor("__r")).withColumn("__hi", F.ceil("__r"))
    targets = targets.withColumn("__frac", F.col("__r") - F.col("__lo"))
    ends = targets.select(*by, "__name", "__frac", F.explode(F.array(
        F.struct(F.lit("lo").alias("side"), F.col("__lo").alias("k")),
        F.struct(F.lit("hi").alias("side"), F.col("__hi").alias("k")))).alias("__e"))
    ends = ends.select(*by, "__name", "__frac", F.col("__e.side").alias("__side"), F.col("__e.k").alias("__k"))
    small = fits_broadcast(ends)
    right = F.broadcast(ends) if small else ends
    cond = [ranked[b] == right[b] for b in by] + [
        (right["__k"] >= ranked["__start"]), (right["__k"] < ranked["__start"] + ranked["__c"])]
    hit = ranked.join(right, on=cond, how="inner").select(
        *[ranked[b] for b in by], right["__name"], right["__frac"], right["__side"], ranked[value_name])
    picked = hit.groupBy(*by, "__name").agg(
        F.first("__frac").alias("__frac"),
        F.max(F.when(F.col("__side") == "lo", F.col(value_name))).alias("__vlo"),
        F.max(F.when(F.col("__side") == "hi", F.col(value_name))).alias("__vhi"),
    )
    picked = picked.withColumn("__q", F.col("__vlo") + (F.col("__vhi") - F.col("__vlo")) * F.col("__frac"))
    wide = picked.groupBy(*by).pivot("__name", list(probs)).agg(F.first("__q"))
    return totals.join(wide, on=by, how="inner") if by else totals.crossJoin(wide)


def quantile_row(df: DataFrame, value: str | Column, probs: Mapping[str, float]) -> DataFrame:
    """Quantiles over the whole frame as a one-row DataFrame (see :func:`exact_quantiles`)."""
    return exact_quantiles(df, value, probs, by=())


def equal_width_bins(df: DataFrame, value: str, bins: int, right_closed: bool = False,
                     first: int = 0) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the least and greatest value, empty bins included.

    Left-closed bins ``[lo + b w, lo + (b + 1) w)`` with the top bin also
    holding the maximum, or right-closed ``(lo + (b - 1) w, lo + b w]`` with
    the first bin also holding the minimum.  Bin numbers start at ``first``.
    Edges are computed as ``lo + b * w`` and each value's bin is corrected
    against those edges, so values on an edge land as the definition says.
    """
    vals = df.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    lo_s, hi_s = vals.agg(F.min("v")).scalar(), vals.agg(F.max("v")).scalar()
    joined = vals.withColumn("lo", lo_s).withColumn("w", (hi_s - lo_s) / float(bins))
    lo, w, v = F.col("lo"), F.col("w"), F.col("v")
    if not right_closed:
        b0 = F.floor((v - lo) / w)
        b1 = F.when(v < lo + b0 * w, b0 - 1).when(v >= lo + (b0 + 1) * w, b0 + 1).otherwise(b0)
        b = F.when(w == 0, F.lit(0)).otherwise(F.least(F.greatest(b1, F.lit(0)), F.lit(bins - 1)))
    else:
        b0 = F.ceil((v - lo) / w)
        b1 = F.when(v > lo + b0 * w, b0 + 1).when(v <= lo + (b0 - 1) * w, b0 - 1).otherwise(b0)
        b = F.when(w == 0, F.lit(1)).otherwise(F.least(F.greatest(b1, F.lit(1)), F.lit(bins))) - 1
    counts = joined.groupBy(b.cast("int").alias("__b")).agg(F.count(F.lit(1)).alias("n"))
    grid = vals.sparkSession.range(1).select(lo_s.alias("lo"), ((hi_s - lo_s) / float(bins)).alias("w"),
                                              F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("__b"))
    out = grid.join(counts, on="__b", how="left")
    return out.select(
        (F.col("__b") + first).cast("int").alias("bin"),
        (F.col("lo") + F.col("__b") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("__b") + 1) * F.col("w")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"),
    )


def kernel_density(df: DataFrame, value: str, by: Sequence[str], points: int = 101, min_n: int = 2) -> DataFrame:
    """Gaussian kernel density on an even grid per group (Silverman's 1.06 s n^-1/5 bandwidth).

    Values are first counted per distinct value, then each grid point sums
    count x phi over the group's distinct values.  The grid (points x
    groups) is the only broadcast side.
    """
    by = list(by)
    vals = df.select(*by, F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    stats = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    stats = stats.filter((F.col("n") >= min_n) & (F.col("s") > 0)).withColumn(
        "h", F.lit(1.06) * F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    grid = stats.select(*by, "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                        "lo", "hi")
    grid = grid.withColumn("x", F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point") / float(points - 1))
    counts = vals.groupBy(*by, "v").agg(F.count(F.lit(1)).alias("c"))
    right = F.broadcast(grid) if fits_broadcast(grid) else grid
    joined = counts.join(right, on=by, how="inner")
    z = (F.col("x") - F.col("v")) / F.col("h")
    phi = F.exp(-0.5 * z * z) / F.sqrt(F.lit(2 * 3.141592653589793))
    dens = joined.groupBy(*by, "point", "x", "n", "h").agg(F.sum(F.col("c") * phi).alias("__s"))
    return dens.select(*by, F.col("point").cast("int").alias("point"), "x",
                       (F.col("__s") / (F.col("n") * F.col("h"))).alias("density"))


def value_shares(df: DataFrame, by: Sequence[str], weight: str | None = None, total_by: Sequence[str] = ()) -> DataFrame:
    """Count (or weight) per value and its percentage of the total (optionally per ``total_by``)."""
    by = list(by)
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    agg = df.groupBy(*by).agg(measure.alias("n"))
    if total_by:
        tot = agg.groupBy(*total_by).agg(F.sum("n").alias("__t"))
        out = agg.join(F.broadcast(tot), on=list(total_by), how="inner")
    else:
        out = agg.withColumn("__t", agg.agg(F.sum("n")).scalar())
    return out.withColumn("share_pct", F.col("n") * 100.0 / F.col("__t")).drop("__t")


def pareto(df: DataFrame, item: str, measure: str) -> DataFrame:
    """Items by descending total with rank and cumulative percent (ties by item ascending).

    The input is the per-item aggregate, which is small; the running sum is
    computed over it.
    """
    w = Window.orderBy(F.col(measure).desc(), F.col(item).asc())
    cum = F.sum(measure).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum(measure).over(Window.partitionBy())
    return df.select(F.row_number().over(w).cast("int").alias("rank"), item, measure,
                     (cum * 100.0 / total).alias("cumulative_pct"))
