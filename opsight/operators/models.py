"""Model helpers around Spark ML: seeded splits, class balancing, metrics, cut-offs, k-means.

Splits and folds come from a seeded hash of the row key, so they are the
same for any partitioning, row order or rerun.  Metrics are computed with
grouped counts; only model-sized numbers reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BUCKETS = 1_000_000


def key_bucket(key: str | Column, seed: int) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed), k.cast("string")), F.lit(HASH_BUCKETS))


def compact(df: DataFrame, rows: int = 50_000) -> DataFrame:
    """The rows held in memory, at least ``rows`` in each partition: models run many short jobs, whose tasks should not be empty.

    Once every core has a partition they grow to ten times ``rows``, since each task of a job sends sums as large as the model.
    """
    df = df.cache()
    n, cores = df.count(), df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(1, min(cores, -(-n // rows)), -(-n // (10 * rows))))


def hash_split(df: DataFrame, key: str, test_fraction: float, seed: int = 42) -> DataFrame:
    """Add boolean ``is_test``: about ``test_fraction`` of keys, chosen by a seeded hash of the key."""
    return df.withColumn("is_test", key_bucket(key, seed) < F.lit(int(round(test_fraction * HASH_BUCKETS))))


def fold_of(key: str, folds: int, seed: int = 7) -> Column:
    """Fold number 0..folds-1 from a seeded hash of the key."""
    return F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key).cast("string")), F.lit(folds)).cast("int")


def upsample(df: DataFrame, label: str, key: str, seed: int = 11) -> DataFrame:
    """Replicate rows of smaller classes until every class matches the largest (inside training data only).

    A class of size n reaches size N by repeating each row floor(N / n)
    times and one more time for a hashed share of rows; no row is dropped.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__cnt"))
    c = counts.withColumn("__ratio", counts.agg(F.max("__cnt")).scalar() / F.col("__cnt"))
    joined = df.join(F.broadcast(c.select(label, "__ratio")), label)
    base = F.floor(F.col("__ratio"))
    extra = (key_bucket(key, seed) < (F.col("__ratio") - base) * HASH_BUCKETS).cast("int")
    reps = (base + extra).cast("int")
    return joined.withColumn("__rep", F.explode(F.sequence(F.lit(1), F.greatest(reps, F.lit(1))))).drop(
        "__rep", "__ratio")


def binary_metrics(df: DataFrame, label: str, prediction: str) -> dict:
    """Confusion counts, accuracy, precision, recall, F1, specificity and NPV (0 on an empty denominator)."""
    r = df.agg(
        F.count_if((F.col(label) == 1) & (F.col(prediction) == 1)).alias("tp"),
        F.count_if((F.col(label) == 0) & (F.col(prediction) == 1)).alias("fp"),
        F.count_if((F.col(label) == 0) & (F.col(prediction) == 0)).alias("tn"),
        F.count_if((F.col(label) == 1) & (F.col(prediction) == 0)).alias("fn"),
    ).collect()[0].asDict()
    return metrics_from_counts(r["tp"], r["fp"], r["tn"], r["fn"])


def metrics_from_counts(tp: int, fp: int, tn: int, fn: int) -> dict:
    def div(a, b):
        return a / b if b else 0.0
    precision, recall = div(tp, tp + fp), div(tp, tp + fn)
    return {"tp": tp, "fp": fp, "tn": tn, "fn": fn, "accuracy": div(tp + tn, tp + fp + tn + fn),
            "precision": precision, "recall": recall, "f1": div(2 * precision * recall, precision + recall),
            "specificity": div(tn, tn + fp), "npv": div(tn, tn + fn)}


def auc(df: DataFrame, label: str, score: str) -> float:
    """Area under the ROC curve with Spark's distributed evaluator (no binning)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    data = df.select(F.col(label).cast("double").alias("__y"), F.col(score).cast("double").alias("__s"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="__s", labelCol="__y", metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(data))


def stratified_split(df: DataFrame, key: str, label: str, test_fraction: float, seed: int = 42) -> DataFrame:
    """Add ``is_test`` holding out round(test_fraction x n) rows of every label, chosen by a seeded key hash."""
    from .tables import number_rows

    h = df.withColumn("__h", key_bucket(key, seed))
    ranked = number_rows(h, ["__h", key], "__r", by=[label])
    sizes = h.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    out = ranked.join(F.broadcast(sizes), label)
    return out.withColumn("is_test", F.col("__r") <= F.round(F.col("__n") * test_fraction)).drop("__h", "__r", "__n")


def best_threshold(df: DataFrame, label: str, score: str, grid: Sequence[float]) -> tuple[float, float]:
    """(cut-off with the highest F1 among ``grid``, that F1); the lowest cut-off wins ties."""
    g = F.array(*[F.lit(float(t)) for t in grid])
    x = df.select(label, score, F.explode(g).alias("t"))
    agg = x.groupBy("t").agg(
        F.count_if((F.col(label) == 1) & (F.col(score) >= F.col("t"))).alias("tp"),
        F.count_if((F.col(label) == 0) & (F.col(score) >= F.col("t"))).alias("fp"),
        F.count_if((F.col(label) == 1) & (F.col(score) < F.col("t"))).alias("fn")).collect()
    best = None
    for r in sorted(agg, key=lambda r: r.t):
        f1 = metrics_from_counts(r.tp, r.fp, 0, r.fn)["f1"]
        if best is None or f1 > best[1] + 1e-15:
            best = (r.t, f1)
    return best


def multiclass_report(df: DataFrame, label: str, prediction: str) -> dict:
    """Confusion matrix, accuracy, weighted precision/recall/F1 and actual vs predicted class shares."""
    rows = df.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n")).collect()
    labels = sorted({r[label] for r in rows} | {r[prediction] for r in rows})
    m = {(r[label], r[prediction]): r["n"] for r in rows}
    total = sum(m.values())
    actual = {c: sum(v for (a, _), v in m.items() if a == c) for c in labels}
    predicted = {c: sum(v for (_, p), v in m.items() if p == c) for c in labels}
    wp = wr = wf = 0.0
    for c in labels:
        tp = m.get((c, c), 0)
        p = tp / predicted[c] if predicted[c] else 0.0
        r_ = tp / actual[c] if actual[c] else 0.0
        f = 2 * p * r_ / (p + r_) if p + r_ else 0.0
        w = actual[c] / total if total else 0.0
        wp, wr, wf = wp + w * p, wr + w * r_, wf + w * f
    return {"confusion": m, "accuracy": sum(m.get((c, c), 0) for c in labels) / total if total else 0.0,
            "weighted_precision": wp, "weighted_recall": wr, "weighted_f1": wf,
            "actual_share": {c: actual[c] / total for c in labels}, "predicted_share": {c: predicted[c] / total for c in labels}}


def standardize(df: DataFrame, cols: Sequence[str], population: bool = True, fill: float | None = 0.0) -> tuple[DataFrame, dict]:
    """Z-scores of ``cols`` (NULL filled first when ``fill`` is given) with the fitted means and deviations."""
    src = df
    if fill is not None:
        src = df.fillna(fill, list(cols))
    sd = F.stddev_pop if population else F.stddev_samp
    stats = src.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[sd(c).alias(f"s_{c}") for c in cols]).collect()[0]
    fitted = {c: (stats[f"m_{c}"], stats[f"s_{c}"]) for c in cols}
    out = src
    for c in cols:
        m, s = fitted[c]
        out = out.withColumn(f"z_{c}", (F.col(c) - F.lit(m)) / F.lit(s) if s else F.lit(0.0))
    return out, fitted


def _sq_dist(cols: Sequence[str], center: Sequence[float]) -> Column:
    expr = None
    for c, v in zip(cols, center):
        d = (F.col(c) - F.lit(float(v)))
        expr = d * d if expr is None else expr + d * d
    return expr


def assign_nearest(df: DataFrame, cols: Sequence[str], centers: Sequence[Sequence[float]], out: str = "cluster") -> DataFrame:
    """Index of the nearest centre (squared Euclidean; lowest index on ties) as a column expression."""
    dists = F.array(*[F.struct(_sq_dist(cols, c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centers)])
    return df.withColumn(out, F.array_min(dists)["i"].cast("int"))


def _farthest(df: DataFrame, cols: Sequence[str], centers: Sequence[Sequence[float]], n: int) -> list[list[float]]:
    """The ``n`` distinct rows farthest from their nearest centre; rows that lie on a centre are left out."""
    nearest = F.array_min(F.array(*[_sq_dist(cols, c) for c in centers]))
    rows = df.select(*cols, nearest.alias("__d")).filter(F.col("__d") > 0).distinct()
    return [[float(r[c]) for c in cols] for r in rows.orderBy(F.col("__d").desc(), *cols).limit(n).collect()]


def lloyd_refine(df: DataFrame, cols: Sequence[str], centers: list[list[float]],
                 out: str = "cluster") -> tuple[DataFrame, list[list[float]]]:
    """Alternate assignment and centre means until no row changes its cluster.

    The centres (k x d numbers) are the only values kept on the driver; each
    round is one distributed aggregate.  An empty cluster restarts at the row
    farthest from its centre, so clusters stay empty only when there are
    fewer distinct rows than clusters.
    """
    before = None
    while True:
        assigned = assign_nearest(df, cols, before or centers, "__before")
        assigned = assign_nearest(assigned, cols, centers, out)
        found = {r[out]: r for r in assigned.groupBy(out).agg(
            F.count_if(F.col("__before") != F.col(out)).alias("__moved"),
            *[F.avg(c).alias(f"m_{c}") for c in cols]).collect()}
        empty = [i for i in range(len(centers)) if i not in found]
        restarts = dict(zip(empty, _farthest(df, cols, centers, len(empty)))) if empty else {}
        if before and not restarts and not any(r["__moved"] for r in found.values()):
            return assigned.drop("__before"), centers
        before, centers = centers, [
            [found[i][f"m_{c}"] for c in cols] if i in found else restarts.get(i, old) for i, old in enumerate(centers)]


def kmeans_cluster(df: DataFrame, cols: Sequence[str], k: int, seed: int = 42, max_iter: int = 100):
    """Spark ML k-means (k-means||) followed by Lloyd refinement to a fixed point.

    The rows are kept in memory while the rounds read them.
    Returns (assigned rows, centres, fitted Spark model).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    held = df.storageLevel.useMemory
    rows = df if held else compact(df)
    vec = VectorAssembler(inputCols=list(cols), outputCol="__features").transform(rows)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="__features").fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centers) < k:
        more = _farthest(rows, cols, centers, 1)
        if not more:
            break
        centers += more
    assigned, centers = lloyd_refine(rows, cols, centers)
    if not held:
        df.unpersist()
    return assigned, centers, model


def cluster_quality(assigned: DataFrame, cols: Sequence[str], centers: Sequence[Sequence[float]],
                    cluster: str = "cluster") -> dict:
    """Silhouette (squared Euclidean, Spark's evaluator), Davies-Bouldin and mean squared distance."""
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=list(cols), outputCol="__f").transform(assigned)
    ev = ClusteringEvaluator(featuresCol="__f", predictionCol=cluster)
    sq = F.element_at(F.array(*[_sq_dist(cols, c) for c in centers]), F.col(cluster) + 1)
    scat = {r[cluster]: r for r in assigned.groupBy(cluster).agg(
        F.avg(F.sqrt(sq)).alias("s"), F.sum(sq).alias("sq"), F.count(F.lit(1)).alias("n")).collect()}
    sil = float(ev.evaluate(vec)) if len(scat) > 1 else float("nan")
    idx = sorted(scat)
    db = 0.0
    for i in idx:
        worst = 0.0
        for j in idx:
            if i != j:
                sep = math.sqrt(sum((a - b) ** 2 for a, b in zip(centers[i], centers[j])))
                worst = max(worst, (scat[i].s + scat[j].s) / sep if sep else float("inf"))
        db += worst
    db = db / len(idx) if idx else float("nan")
    total = sum(r.n for r in scat.values())
    msd = sum(r.sq for r in scat.values()) / total if total else float("nan")
    return {"silhouette": sil, "davies_bouldin": db, "mean_squared_distance": msd}


def grade_clusters(q: dict) -> str:
    """Good at silhouette >= 0.5 and Davies-Bouldin <= 1, acceptable at >= 0.3 and <= 1.5, else poor."""
    s, d = q["silhouette"], q["davies_bouldin"]
    if s >= 0.5 and d <= 1:
        return "good"
    if s >= 0.3 and d <= 1.5:
        return "acceptable"
    return "poor"


def sweep_k(df: DataFrame, cols: Sequence[str], ks: Sequence[int], seed: int = 42) -> list[tuple[int, float]]:
    """Within-cluster sum of squares for each k (k = 1 is the total sum of squares).

    Several k are tried at a time, since the short jobs of one leave most cores idle.  Each
    keeps its own vectors in memory, so ``df`` is best held there too.
    """
    from pyspark import inheritable_thread_target
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=list(cols), outputCol="__features").transform(df)

    def cost(k: int) -> float:
        if k == 1:
            means = df.agg(*[F.avg(c).alias(c) for c in cols]).collect()[0]
            return float(df.agg(F.sum(_sq_dist(cols, [means[c] for c in cols]))).collect()[0][0])
        return float(KMeans(k=k, seed=seed, maxIter=50, featuresCol="__features").fit(vec).summary.trainingCost)

    with ThreadPool(4) as pool:
        return list(zip(ks, pool.map(inheritable_thread_target(df.sparkSession)(cost), ks, chunksize=1)))


def choose_k(sweep: Sequence[tuple[int, float]], rule: str = "cost_ratio") -> int:
    """``cost_ratio``: smallest cost(k) / cost(k-1); ``drop_ratio``: largest drop(k) / drop(k-1)."""
    costs = dict(sweep)
    ks = sorted(costs)
    if rule == "cost_ratio":
        cands = [(costs[k] / costs[p] if costs[p] else float("inf"), k) for p, k in zip(ks, ks[1:])]
        return min(cands)[1]
    drops = {k: costs[k] - costs[n] for k, n in zip(ks, ks[1:])}
    dk = sorted(drops)
    cands = [(drops[k] / drops[p] if drops[p] else float("-inf"), k) for p, k in zip(dk, dk[1:])]
    return max(cands)[1] if cands else ks[0]


def component_clusters(df: DataFrame, key: str, features: Sequence[str], ks: Sequence[int] = tuple(range(1, 11)),
                       seed: int = 42, variance: float = 0.8) -> tuple[DataFrame, list[str], list[list[float]]]:
    """Clusters of standardised features: PCA to ``variance`` explained (at least 2), k by cost ratio, k-means.

    Returns (rows with their component scores and cluster, names of the scores, centres).
    """
    from pyspark.ml.feature import PCA, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    base = compact(df.select(key, *features).fillna(0.0, list(features)))
    z, _ = standardize(base, features, population=False, fill=0.0)
    zcols = [f"z_{c}" for c in features]
    vec = VectorAssembler(inputCols=zcols, outputCol="__zv").transform(z)
    model = PCA(k=len(zcols), inputCol="__zv", outputCol="__pcv").fit(vec)
    cum, k_pc = 0.0, len(zcols)
    for i, v in enumerate(model.explainedVariance.toArray()):
        cum += v
        if cum >= variance:
            k_pc = max(2, i + 1)
            break
    scores = model.transform(vec).withColumn("__pc", vector_to_array("__pcv"))
    pcs = [f"pc{i + 1}" for i in range(k_pc)]
    scores = scores.select(key, *features, *[F.col("__pc")[i].alias(p) for i, p in enumerate(pcs)]).cache()
    k = choose_k(sweep_k(scores, pcs, ks, seed))
    assigned, centers, _ = kmeans_cluster(scores, pcs, k, seed)
    return assigned, pcs, centers


def pca_segments(df: DataFrame, key: str, features: Sequence[str], ks: Sequence[int] = tuple(range(1, 11)),
                 seed: int = 42, variance: float = 0.8) -> DataFrame:
    """Segments of ``component_clusters``: one row per key with the number of clusters, the cluster, the first two
    component scores, and each feature's cluster mean scaled 0-100 across clusters.
    """
    from pyspark.sql import Window

    assigned, _, centers = component_clusters(df, key, features, ks, seed, variance)
    k = len(centers)
    prof = assigned.groupBy("cluster").agg(*[F.avg(c).alias(f"__m_{c}") for c in features])
    whole = Window.partitionBy()
    for c in features:
        lo, hi = F.min(f"__m_{c}").over(whole), F.max(f"__m_{c}").over(whole)
        prof = prof.withColumn(f"{c}_score", F.when(hi > lo, (F.col(f"__m_{c}") - lo) * 100.0 / (hi - lo)).otherwise(50.0))
    out = assigned.join(prof.select("cluster", *[f"{c}_score" for c in features]), "cluster")
    return out.select(key, F.lit(k).alias("k"), "cluster", "pc1", "pc2", *[f"{c}_score" for c in features])
