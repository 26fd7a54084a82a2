import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def docs(spark, odd):
    """Documents with nulls and repeated rows, and extra columns named like those that stages add."""
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(300)
    one = docs.where("text is not null").limit(1)
    return docs.union(one).union(one).withColumn("target", F.lit("mine")).withColumn("size", F.lit(7)).persist()


@pytest.mark.parametrize("name,stage", pipeline.STAGES)
def test_every_stage_takes_odd_and_empty_documents(spark, odd, docs, name, stage):
    kept = stage(spark, docs, odd)
    last = name == pipeline.STAGES[-1][0]
    assert kept.columns == (docs.columns if not last else [c for c in docs.columns if c != "target"] + ["source_size", "target", "taken"])
    assert 0 < kept.count() <= (2 if last else 1) * docs.count() and {r[0] for r in kept.select("size").distinct().collect()} == {7}
    assert stage(spark, docs.limit(0), odd).count() == 0


def test_one_row_of_each_group_stays(spark, odd):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (1, text), (1, text), (2, text), (3, text + " end"), (4, "other words here"), (None, "no id"), (None, "no id"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = pipeline.keep_one_of_each_group(spark, docs, odd).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, text), (4, "other words here"), (None, "no id"), (5, None), (6, "")]))


def test_decisions_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").where("text is not null").first().text
    # A made-up credential and a copied benchmark item.
    added = [(-1, f"before {item} after"), (-2, "the password = hunter2hunter2 is here")]
    more = docs.select("doc_id", "text", "source", "n_chars").union(spark.createDataFrame(
        [(i, t, "src0", len(t)) for i, t in added], "doc_id long, text string, source string, n_chars long"))
    assert -1 not in {r.doc_id for r in pipeline.drop_benchmark_leaks(spark, more, sf001).collect()}
    masked = pipeline.mask_secrets(spark, more, sf001).where("doc_id = -2").first()
    assert "hunter2" not in masked.text and masked.n_chars == len(masked.text)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").join(docs, "doc_id").select("doc_id", "quality").collect()
    kept = {r.doc_id for r in pipeline.keep_good_quality(spark, docs, sf001).select("doc_id").collect()}
    assert sum((r.doc_id in kept) == bool(r.quality) for r in labels) >= 0.95 * len(labels)
