"""From raw documents to a training mix, stage by stage.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last adds how much of each document the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.decontamination import benchmark_matches
from opsight.llm.jaccard_join import similar_documents
from opsight.llm.quality import fit_neighbours, quality_score
from opsight.llm.secret_scan import masked, secret_spans
from opsight.llm.source_mix import mix_sources, mixed_text, word_count
from opsight.llm.tables import stored
from opsight.operators.joins import fits_broadcast
from opsight.session import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not listed; a list of checked size travels instead of the texts."""
    ids = stored(ids, "dropped")
    return docs.join(F.broadcast(ids) if fits_broadcast(ids) else ids, "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that their labelled neighbours do not vote down; null and empty texts are judged like any other."""
    score = quality_score(fit_neighbours(docs, read_table(spark, sf_dir, "labels")), spark)
    return docs.where(score("text") >= 0.3)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Of rows that share an id, or have none, one stays for each different text.
    """
    groups = stored(similar_documents(docs).select("doc_id", "component_id"), "groups")
    kept = _without(docs, groups.where("doc_id != component_id").select("doc_id").distinct())
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("__id")), "repeated")
    if repeated.isEmpty():
        return kept
    same = F.col("doc_id").eqNullSafe(F.col("__id"))
    repeated = F.broadcast(repeated) if fits_broadcast(repeated) else repeated
    once = kept.join(repeated, same, "left_semi").withColumn("__text", F.xxhash64("text")).dropDuplicates(["doc_id", "__text"])
    return kept.join(repeated, same, "left_anti").union(once.drop("__text"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; a document without text or id stays."""
    leaks = benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, leaks.select("doc_id").distinct())


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret replaced by a mark; a text without secrets is unchanged, also null."""
    found = secret_spans(docs, out="__secrets")
    hit = F.size("__secrets") > 0
    found = found.withColumn("text", F.when(hit, masked("text", "__secrets")).otherwise(F.col("text")))
    return found.withColumn("n_chars", F.when(hit, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(
        *docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: one row for each time a document is taken, with the part taken.

    Adds ``size`` (words of the document, unless the documents have such a
    column), source_size, target and taken.
    """
    mix = mixed_text(mix_sources(docs.withColumn("__words", word_count("text")), size="__words"), size="__words")
    return mix.drop("__words") if "size" in docs.columns else mix.withColumnRenamed("__words", "size")


STAGES = [("quality", keep_good_quality), ("near_duplicates", keep_one_of_each_group),
          ("benchmark_leaks", drop_benchmark_leaks), ("secrets", mask_secrets), ("source_mix", mix_by_source)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
