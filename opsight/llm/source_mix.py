"""Mixing sources to target weights, in whole blocks of words.

1. Each source gets a share of the budget by its weight, but never more than
   ``repeats`` times its size; the excess is shared again by weight.
2. Sainte-Laguë apportionment hands out equal blocks of words, first among
   the sources by their targets, then among the shards of each source by
   their sizes: a block goes wherever the quotient weight / (2 blocks + 1) is
   highest.
3. A shard takes its blocks from its documents in a seeded order, and starts
   again from the first document when all have been taken once.

Only per-source and per-shard totals meet in one task; a large source is
split into more shards.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.tables import number_rows
from ..session import read_table
from .tables import stored

BLOCK_WORDS = 64
SHARD_ROWS = 2000
WEIGHTS = (3, 1, 2)


def word_count(text: str):
    """Words of a text column; null texts have none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def apportion(parties: DataFrame, group: list[str], party: str, weight: str, seats: str, out: str) -> DataFrame:
    """``parties`` with a column of whole seats by the Sainte-Laguë rule; ties go to the smaller ``party``.

    ``seats`` holds the group's number of seats on each of its rows.  Rounded
    shares are right up to half a seat for each party, so only the quotients
    next to them are ranked: about two for each party.  Without any weight
    nobody gets a seat.
    """
    whole = Window.partitionBy(*group)
    start = parties.withColumns({"__w": F.sum(weight).over(whole), "__n": F.count(F.lit(1)).over(whole)}).withColumn(
        "__k", F.when(F.col("__w") > 0, F.greatest(F.lit(0), F.ceil(
            F.col(seats) * F.col(weight) / F.col("__w") - 0.5))).otherwise(0).cast("long"))
    start = start.withColumn("__gap", F.when(F.col("__w") > 0, F.col(seats) - F.sum("__k").over(whole)).otherwise(0))
    steps = F.ceil(F.col(weight) / F.col("__w") * F.col("__n") / 2) + 1
    # The block's number: the next ones where blocks are left over, the last ones where too many went out.
    number = F.when(F.col("__gap") > 0, F.col("__k") + F.col("__j")).otherwise(F.col("__k") - 1 - F.col("__j"))
    near = start.where((F.col("__gap") != 0) & (F.col(weight) > 0)).withColumn(
        "__j", F.explode(F.sequence(F.lit(0), steps.cast("int") - 1))).withColumn("__at", number).where("__at >= 0")
    order = Window.partitionBy(*group).orderBy(
        -F.signum(F.col("__gap").cast("double")) * F.col(weight) / (2 * F.col("__at") + 1),
        F.signum(F.col("__gap").cast("double")) * F.col(party))
    moved = near.withColumn("__r", F.row_number().over(order)).where(F.col("__r") <= F.abs("__gap")).groupBy(
        *group, party).agg(F.count(F.lit(1)).alias("__moved"))
    return start.join(moved, [*group, party], "left").withColumn(out, (F.col("__k") + F.signum(
        F.col("__gap").cast("double")) * F.coalesce("__moved", F.lit(0))).cast("long")).select(*parties.columns, out)


def source_targets(sources: DataFrame, budget_share: float, repeats: int) -> DataFrame:
    """``sources`` (source_size, weight) with a column ``target``: weighted shares, capped and shared again."""
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    cap, level = F.col("source_size") * F.lit(float(repeats)), 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        held, open_weight = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)),
                                        F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        now = (total * min(budget_share, repeats) - held) / open_weight if open_weight else level
        if now <= level:
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))
        level = now


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size",
                weights: tuple = WEIGHTS, budget_share: float = 1.5, repeats: int = 2, seed: int = 17) -> DataFrame:
    """``docs`` with source_size, target (words of its source) and taken (words the mix takes of the document).

    ``size`` names the column of document sizes.  Sources in code point order,
    null last, have the given weights in turn.  No document is taken more than
    ``repeats`` times; equal inputs and seeds give equal results.  An empty
    table gives an empty one; empty documents are never taken.  Columns of
    ``docs`` that have the names of the three results are replaced.
    """
    docs = docs.drop(*({"source_size", "target", "taken"} - {key, source, size}))
    shard = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.col("__shards"))
    groups = docs.groupBy(F.col(source).isNull().alias("__null"), F.coalesce(source, F.lit("")).alias("__source")).agg(
        F.sum(size).alias("source_size"), F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("__shards"))
    ranked = number_rows(stored(groups, "source-sizes"), ["__null", "__source"], "__rank").withColumn(
        "weight", F.element_at(F.array(*[F.lit(w) for w in weights]), (F.pmod("__rank", F.lit(len(weights))) + F.when(
            F.pmod("__rank", F.lit(len(weights))) == 0, len(weights)).otherwise(0)).cast("int")))
    targets = source_targets(stored(ranked, "sources"), budget_share, repeats).withColumn("__all", F.lit(0))
    targets = targets.withColumn("__seats", F.round(F.sum("target").over(Window.partitionBy("__all")) / BLOCK_WORDS))
    targets = stored(apportion(targets, ["__all"], "__rank", "target", "__seats", "__quota"), "source-quotas").select(
        "__null", "__source", "__shards", "source_size", "target", "__quota")
    names = [F.col(source).isNull().alias("__null"), F.coalesce(source, F.lit("")).alias("__source")]
    placed = docs.select("*", *names).join(targets, ["__null", "__source"]).withColumn("__shard", shard)
    keys = ["__null", "__source"]
    shards = placed.groupBy(*keys, "__shard", "__quota").agg(F.sum(size).alias("__size"))
    shards = apportion(shards, keys, "__shard", "__size", "__quota", "__blocks").select(
        *keys, "__shard", "__size", "__blocks")
    order = Window.partitionBy(*keys, "__shard").orderBy(F.xxhash64(F.lit(seed + 1), F.col(key)), key, size)
    before = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size)
    part = lambda turn: F.greatest(F.lit(0), F.least(
        F.col(size), F.col("__blocks") * BLOCK_WORDS - F.col("__size") * turn - F.col("__before")))
    return placed.withColumn("__before", before).join(shards, [*keys, "__shard"]).withColumn(
        "taken", sum((part(t) for t in range(1, repeats)), part(0)).cast("long")).select(
            *docs.columns, "source_size", "target", "taken")


def mixed_text(mix: DataFrame, text: str = "text", size: str = "size") -> DataFrame:
    """One row for each time that a document is taken; ``taken`` counts its words, and the text holds just these."""
    turns = F.ceil(F.col("taken") / F.col(size)).cast("int")
    rows = mix.where("taken > 0").withColumn("__turn", F.explode(F.sequence(F.lit(1), turns))).withColumn(
        "taken", F.least(F.col(size), F.col("taken") - (F.col("__turn") - 1) * F.col(size)))
    first = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"([^\x20\x09-\x0D]+)")), F.lit(1),
                                 F.col("taken").cast("int")), " ")
    return rows.withColumn(text, F.when(F.col("taken") < F.col(size), first).otherwise(F.col(text))).drop("__turn")


def document_mix(spark, base: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    sizes = stored(read_table(spark, base, "documents").select("doc_id", "source", word_count("text").alias("size")),
                   "document-sizes")
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken")
