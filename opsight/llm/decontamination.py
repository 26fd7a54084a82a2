"""Documents that contain benchmark items, word for word or nearly so.

A document is compared with an item through windows of the item's length.
Any window similar to an item shares a word n-gram with it, and the places
of that n-gram in both fix where the window starts.  Window and item get
64-bit SimHash fingerprints, which must agree in one of ``RADIUS + 1`` bit
blocks (as all fingerprints within the radius do) and differ in at most
``RADIUS`` bits.  The weighted overlap of the n-grams, each weighted by its
number of occurrences, decides.

Everything is built from DataFrame functions.  Documents are read once and
not shuffled: the items' n-grams are broadcast after a check of their
number, and only windows that start a run of common n-grams move on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import fits_broadcast
from ..session import read_table
from .tables import stored

RADIUS = 20
SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SPACE), lambda w: w != "")


def _ngrams(words: Column, width) -> Column:
    """Hashes of all runs of ``width`` words."""
    width = F.lit(width) if isinstance(width, int) else width
    return _let(words, lambda w: F.when(F.size(w) >= width, F.transform(
        F.sequence(F.lit(1), F.size(w) - width + 1), lambda i: F.xxhash64(F.slice(w, i, width)))).otherwise(
            F.array().cast("array<bigint>")))


def simhash(grams: Column) -> Column:
    """64 bits, each the majority of that bit over all n-grams."""
    def add(fingerprint: Column, bit: Column) -> Column:
        ones = F.aggregate(grams, F.lit(0), lambda n, h: n + 2 * F.getbit(h, bit).cast("int") - 1)
        return fingerprint.bitwiseOR(F.call_function("shiftleft", (ones > 0).cast("long"), bit))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), add)


def within_radius(a: Column, b: Column) -> Column:
    """Fingerprints that agree in one of RADIUS + 1 blocks and differ in at most RADIUS bits."""
    different, edges = a.bitwiseXOR(b), [round(i * 64 / (RADIUS + 1)) for i in range(RADIUS + 2)]
    agree = F.lit(False)
    for low, high in zip(edges, edges[1:]):
        mask = ((1 << high) - (1 << low)) - ((1 << 64) if high == 64 else 0)
        agree = agree | (different.bitwiseAND(F.lit(mask).cast("long")) == 0)
    return agree & (F.bit_count(different) <= RADIUS)


def weighted_overlap(a: Column, b: Column) -> Column:
    """Common occurrences of the n-grams of two arrays over all occurrences."""
    count = lambda grams, g: F.size(F.filter(grams, lambda x: x == g))
    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, g: n + F.least(count(a, g), count(b, g)))
    return _let(common, lambda c: c / (F.size(a) + F.size(b) - c))


def benchmark_matches(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                      item: str = "item_id", item_text: str = "text", width: int = 5,
                      similarity: float = 0.8) -> DataFrame:
    """One row for each document and item that it contains: the best window and its similarity.

    Columns: doc_id, item_id, first_word and n_words of the window (words
    count from 0), similarity.  Words are compared in lower case.  An item of
    fewer than ``width`` words is one n-gram, found only word for word.  Null
    and empty texts match nothing; rows with equal ids count as one document.
    """
    known = items.select(F.col(item).alias("item_id"), _words(item_text).alias("w")).where("size(w) > 0").distinct()
    known = known.withColumn("width", F.least(F.size("w"), F.lit(width)))
    known = stored(known.select("item_id", "width", _ngrams(F.col("w"), F.col("width")).alias("grams")).withColumn(
        "item_print", simhash(F.col("grams"))), "benchmark-items")
    places = known.select("item_id", "width", F.posexplode("grams").alias("offset", "gram"), "grams", "item_print")
    places = places.withColumn("before", F.when(F.col("offset") > 0, F.get("grams", F.col("offset") - 1)))
    found = None
    # At most ``width`` different lengths; short items are rare, so this is nearly always one.
    for n, in known.select("width").distinct().orderBy("width").collect():
        of_width = places.where(F.col("width") == n).select("item_id", "offset", "gram", "before")
        if fits_broadcast(of_width):
            of_width = F.broadcast(of_width)
        grams = docs.select(F.col(key).alias("doc_id"), _ngrams(_words(text), n).alias("doc_grams"))
        hits = grams.select("doc_id", "doc_grams", F.posexplode("doc_grams").alias("at", "gram")).join(of_width, "gram")
        runs = hits.where(F.col("before").isNull() | (F.col("at") == 0) | (
            F.get("doc_grams", F.greatest(F.col("at") - 1, F.lit(0))) != F.col("before")))
        windows = runs.join(F.broadcast(known) if fits_broadcast(known) else known, "item_id").withColumn(
            "first_word", F.greatest(F.col("at") - F.col("offset"), F.lit(0))).select(
                "doc_id", "item_id", "first_word", "grams", "item_print", (F.size("grams") + n - 1).alias("n_words"),
                F.slice("doc_grams", F.col("first_word") + 1, F.size("grams")).alias("window"))
        found = windows if found is None else found.union(windows)
    if found is None:
        return docs.select(F.col(key).alias("doc_id"), F.lit(0).alias("item_id"), F.lit(0).alias("first_word"),
                           F.lit(0).alias("n_words"), F.lit(0.0).alias("similarity")).where(F.lit(False))
    close = found.where(within_radius(simhash(F.col("window")), F.col("item_print"))).withColumn(
        "similarity", weighted_overlap(F.col("window"), F.col("grams"))).where(F.col("similarity") >= similarity)
    best = close.groupBy("doc_id", "item_id").agg(F.max(F.struct(
        "similarity", (-F.col("first_word")).alias("place"), "n_words")).alias("b"))
    return best.select("doc_id", "item_id", (-F.col("b.place")).alias("first_word"), "b.n_words", "b.similarity")


def benchmark_leaks(spark, base: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return benchmark_matches(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
