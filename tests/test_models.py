import os

import numpy as np
import pytest

from opsight.operators import models
from opsight.operators.models import best_threshold, metrics_from_counts, upsample
from opsight.session import read_table


def test_sentiment_naive_bayes_laws(spark, sf001):
    from opsight.plans import text_models as M
    out = M.sentiment_naive_bayes(spark, sf001).cache()
    rows = out.collect()
    assert {r.predicted for r in rows} <= {"positive", "neutral", "negative"}
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert sum(r.predicted == r.sentiment for r in rows) / len(rows) >= 0.8
    docs = M.labelled_docs(read_table(spark, sf001, "cases").dropDuplicates(["case_id"]), "case_id", "comment").count()
    assert abs(len(rows) / docs - 0.3) <= 0.03


def test_best_threshold_lowest_wins_ties(spark):
    df = spark.createDataFrame([(1, 0.95), (0, 0.05)], "y int, s double")
    t, f1 = best_threshold(df, "y", "s", [0.1, 0.5, 0.9])
    assert t == 0.1 and f1 == 1.0


def test_metrics_zero_denominators():
    m = metrics_from_counts(0, 0, 5, 0)
    assert m["precision"] == 0.0 and m["recall"] == 0.0 and m["f1"] == 0.0 and m["specificity"] == 1.0


def test_upsample_balances_without_dropping(spark):
    df = spark.createDataFrame([(i, 1 if i < 10 else 0) for i in range(100)], "k long, label int")
    up = upsample(df, "label", "k")
    counts = {r.label: r["count"] for r in up.groupBy("label").count().collect()}
    assert counts[0] == 90 and 80 <= counts[1] <= 100
    assert up.select("k").distinct().count() == 100


def test_lexicon_negation_and_range(spark):
    from opsight.plans.text_models import lexicon_scores
    # invented comments for the test
    df = spark.createDataFrame([("a", "very good service"), ("b", "not good"), ("c", ""), ("d", "terrible awful")],
                               "k string, t string")
    got = {r.k: r for r in lexicon_scores(df, "k", "t").collect()}
    assert got["a"].compound > 0.2 and got["a"].label == "positive"
    assert got["b"].compound < 0 and got["c"].compound == 0.0 and got["c"].label == "neutral"
    assert got["d"].label == "negative" and all(-1 <= r.compound <= 1 for r in got.values())


def test_lexicon_reads_contracted_negations(spark):
    from opsight.plans.text_models import lexicon_scores
    # invented comments for the test
    df = spark.createDataFrame([("a", "It isn't good"), ("b", "They don’t love it"), ("c", "very good, not slow"), ("d", None)],
                               "k string, t string")
    got = {r.k: r for r in lexicon_scores(df, "k", "t").collect()}
    assert got["a"].label == got["b"].label == "negative"
    total = 1.9 + 0.293 + 1.4 * 0.74
    assert abs(got["c"].compound - total / (total * total + 15) ** 0.5) < 1e-9
    assert got["d"].compound == 0.0


def test_refined_clusters_are_a_fixed_point_without_empty_ones(spark):
    from opsight.operators.models import lloyd_refine
    df = spark.createDataFrame([(float(x), float(x % 3)) for x in [0, 1, 2, 50, 51, 52, 100, 101, 200]], "x double, y double")
    # the last two centres start far from every row, so they are empty at first
    out, centers = lloyd_refine(df, ["x", "y"], [[0.0, 0.0], [60.0, 0.0], [9e6, 0.0], [8e6, 0.0]])
    rows = out.collect()
    assert {r.cluster for r in rows} == {0, 1, 2, 3}
    for i, c in enumerate(centers):
        mine = [r for r in rows if r.cluster == i]
        assert abs(sum(r.x for r in mine) / len(mine) - c[0]) < 1e-9
    for r in rows:
        d = [(r.x - c[0]) ** 2 + (r.y - c[1]) ** 2 for c in centers]
        assert d[r.cluster] <= min(d) + 1e-9


def test_clusters_of_fewer_distinct_rows_than_centres(spark):
    from opsight.operators.models import kmeans_cluster
    df = spark.createDataFrame([(1.0,), (1.0,), (5.0,)], "x double")
    out, _, _ = kmeans_cluster(df, ["x"], 3)
    got = {(r.x, r.cluster) for r in out.collect()}
    assert len(got) == 2 and len({c for _, c in got}) == 2


def test_unset_checkpoint_folder_is_an_error_on_a_cluster():
    from types import SimpleNamespace

    import pytest
    from opsight.session import ensure_checkpoint_dir
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default),
                              sparkContext=SimpleNamespace(master="spark://head:7077"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session)


def test_clusters_of_few_rows_are_sought_in_one_task(spark):
    rows = [(i, float(i % 7), float(i % 3), float(i)) for i in range(90)]
    df = spark.createDataFrame(rows, "id int, a double, b double, c double").repartition(8)
    found, columns, centres = models.component_clusters(df, "id", ["a", "b", "c"], ks=(1, 2, 3))
    assert found.rdd.getNumPartitions() == 1 and found.count() == 90
    quality = models.cluster_quality(found, columns, centres)
    apart = found.toPandas()
    want = sum(((apart[c] - apart["cluster"].map(lambda i: centres[i][j])) ** 2).mean() for j, c in enumerate(columns))
    assert abs(quality["mean_squared_distance"] - want) < 1e-9


def test_compact_rows_grow_once_every_core_is_busy(spark):
    from opsight.operators.models import compact

    cores = spark.sparkContext.defaultParallelism
    held = lambda n: compact(spark.range(n, numPartitions=40), rows=100).rdd.getNumPartitions()
    assert [held(50), held(250), held(cores * 300), held(cores * 2000)] == [1, 3, cores, 2 * cores]


def test_several_cluster_counts_are_tried_at_a_time(spark, monkeypatch):
    from threading import Barrier

    from pyspark.ml.clustering import KMeans
    from opsight.operators.models import sweep_k

    both, fit = Barrier(2, timeout=60), KMeans.fit

    def meet(self, rows):
        both.wait()
        return fit(self, rows)

    monkeypatch.setattr(KMeans, "fit", meet)
    df = spark.createDataFrame([(float(x),) for x in (0, 1, 10, 11)], "x double").cache()
    costs = dict(sweep_k(df, ["x"], [1, 2, 4]))
    assert {k: round(v, 6) for k, v in costs.items()} == {1: 101.0, 2: 1.0, 4: 0.0}
    df.unpersist()
