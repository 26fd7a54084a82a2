"""Phrases whose words occur together more often than apart, found with stripes.

A stripe is the counter of the words that follow a prefix.  Every block of
text builds one structure of stripes: each word keys the counter of its next
words, and each pair of words the counter of the third.  Blocks are merged
element by element in buckets of prefixes, and the merged structure gives all
that the score needs: its entries are the counts of three-word phrases, the
total of a stripe is the count of its two-word prefix, and the largest entry
says which longer phrase covers the prefix.

A first pass counts words.  It tells which words are frequent enough to fill
a bucket of their own; the stripes of such a word, and of pairs of such words,
are dealt to several buckets in proportion to their counts, and the parts of a
pair's total are added up afterwards.  Only counts of frequent phrases leave
the buckets.  Words travel as 64-bit fingerprints of language and word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import read_table, ship_package
from .tables import stored
from .text_blocks import blocks, mix, word_spans

BLOCK_BYTES = 4 << 20
BUCKET_WORDS = 1_000_000
MIN_BUCKETS = 256
END = np.uint64(0)
STRIPES = "bucket long, firsts binary, seconds binary, thirds binary, marks binary, more binary"
PHRASES = "first long, second long, third long, n long"
# A-Z in lower case; the marks and line ends that separate pieces become line feeds.
_PIECES = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_PAIR, _TRIPLE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * _PAIR + second)


def _text_words(batches):
    """For each block of texts: languages, word fingerprints, text and piece numbers, bytes and places of the words.

    Texts are hashed a megabyte at a time, which needs many times their size.
    """
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // BLOCK_BYTES
        cuts = [0, *np.flatnonzero(np.diff(sizes)) + 1, batch.num_rows]
        for part in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a):
            texts, langs = part["text"].to_pylist(), part["lang"].to_pylist()
            keys = part["lang_key"].to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            found, size, pieces = [], 0, 0
            for a, b in blocks(texts):
                h, offsets, raw, starts, ends = word_spans([(t or b"").translate(_PIECES) + b"\n" for t in texts[a:b]], lower=False)
                owner = np.repeat(np.arange(a, b, dtype=np.int32), np.diff(offsets))
                piece = np.cumsum(raw == 10, dtype=np.int32)
                found.append((np.maximum(mix(h + keys[owner]), np.uint64(1)), owner, piece[starts] + pieces, raw, starts + size, ends + size))
                size, pieces = size + len(raw), pieces + piece[-1]
            yield langs, *map(np.concatenate, zip(*found))


def _count_words(batches):
    """Distinct words of each block with their counts."""
    for langs, h, owner, _, raw, starts, ends in _text_words(batches):
        keys, at, n = np.unique(h, return_index=True, return_counts=True)
        body = raw.tobytes()
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([langs[i] for i in owner[at].tolist()], pa.string()),
            "word": pa.array([body[i:j].decode() for i, j in zip(starts[at].tolist(), ends[at].tolist())], pa.string()),
            "key": pa.array(keys.view(np.int64)), "n": pa.array(n, pa.int64())})


class Spread:
    """Which bucket holds the count of a phrase: one for all that a word starts, more for frequent words."""

    def __init__(self, buckets: int, words: int, hot: dict[int, int]):
        self.buckets, self.words = buckets, max(words, 1)
        self.hot = np.asarray(sorted(k % (1 << 64) for k in hot), dtype=np.uint64)
        count = {k % (1 << 64): n for k, n in hot.items()}
        self.count = np.asarray([count[int(k)] for k in self.hot] + [0], dtype=np.int64)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Counts of frequent words, 0 for the others."""
        at = np.searchsorted(self.hot, keys)
        known = np.append(self.hot, END)[at] == keys
        return np.where(known, self.count[at], 0)

    def parts(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Number of buckets that share the stripe of a pair."""
        return -(-np.minimum(first, second) * self.buckets // self.words)

    def order(self, h: np.ndarray, second: np.ndarray, third: np.ndarray, n: np.ndarray, n2: np.ndarray) -> np.ndarray:
        """Sort keys: bucket first, then the same first word, then the same pair (32, 16 and 16 bits)."""
        pair = _pair(h, second)
        parts = np.maximum(self.parts(n, n2), 1).astype(np.uint64)
        place = np.where(n > 0, np.where(parts > 1, mix(pair + mix(third) % parts), pair), mix(h))
        leaf = mix(pair * _TRIPLE + third)
        return (place >> np.uint64(32) << np.uint64(32)) | (pair & np.uint64(0xFFFF0000)) | (leaf & np.uint64(0xFFFF))

    def bucket(self, order: np.ndarray) -> np.ndarray:
        return (order >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)


def _build_stripes(spread: Spread):
    """Stripes of each block, one packed row for each bucket."""

    def build(batches):
        for _, h, _, piece, *_ in _text_words(batches):
            if len(h) < 2:
                continue
            near = piece[1:] == piece[:-1]
            after = np.zeros(len(h), dtype=np.uint64)
            after[:-2][piece[2:] == piece[:-2]] = h[2:][piece[2:] == piece[:-2]]
            count = spread.counts(h)
            first, second, third = h[:-1][near], h[1:][near], after[:-1][near]
            key = spread.order(first, second, third, count[:-1][near], count[1:][near])
            order = np.argsort(key)
            key, first, second, third = key[order], first[order], second[order], third[order]
            if not len(key):
                continue
            bucket = spread.bucket(key)
            new1 = np.concatenate([[True], (first[1:] != first[:-1]) | (bucket[1:] != bucket[:-1])])
            new2 = new1 | np.concatenate([[True], second[1:] != second[:-1]])
            leaf = np.flatnonzero(new2 | np.concatenate([[True], third[1:] != third[:-1]]))
            n = np.diff(np.append(leaf, len(key)))
            new1, new2, bucket = new1[leaf], new2[leaf], bucket[leaf]
            marks = (np.minimum(n, 63) | new2 * 64 | new1 * 128).astype(np.uint8)
            begin = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
            columns = {"thirds": third[leaf], "marks": marks}
            parts = {name: [c[i:j].tobytes() for i, j in zip(begin, [*begin[1:], len(leaf)])] for name, c in columns.items()}
            for name, chosen, values in (("firsts", new1, first[leaf]), ("seconds", new2, second[leaf]),
                                         ("more", n > 62, n.astype(np.int64))):
                cut = np.concatenate([[0], np.cumsum(chosen)])[[*begin, len(leaf)]]
                held = values[chosen]
                parts[name] = [held[i:j].tobytes() for i, j in zip(cut[:-1], cut[1:])]
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(bucket[begin].astype(np.int64))} | {
                name: pa.array(parts[name], pa.binary()) for name in ("firsts", "seconds", "thirds", "marks", "more")})

    return build


def _sums(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position of one entry of each distinct key, sum of its counts)."""
    order = np.argsort(keys)
    new = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
    return order[new], np.add.reduceat(n[order], new)


def _merge_stripes(spread: Spread, least: int):
    """Counts of frequent phrases of a bucket: entries of the merged stripes, and totals (third word 0)."""

    def merge(table: pa.Table) -> pa.Table:
        column = {name: b"".join(table[name].to_pylist()) for name in ("firsts", "seconds", "thirds", "marks", "more")}
        marks = np.frombuffer(column["marks"], dtype=np.uint8)
        first = np.frombuffer(column["firsts"], dtype=np.uint64)[np.cumsum(marks >> 7) - 1]
        second = np.frombuffer(column["seconds"], dtype=np.uint64)[np.cumsum(marks >> 6 & 1) - 1]
        third = np.frombuffer(column["thirds"], dtype=np.uint64)
        n = (marks & 63).astype(np.int64)
        n[n == 63] = np.frombuffer(column["more"], dtype=np.int64)
        pair = _pair(first, second)
        at, total = _sums(mix(pair * _TRIPLE + third), n)
        entry = (total >= least) & (third[at] != END)
        head, prefix = _sums(pair[at], total)
        head = at[head]
        shared = spread.parts(spread.counts(first[head]), spread.counts(second[head])) > 1
        keep = (prefix >= least) | shared
        at, total, head, prefix = at[entry], total[entry], head[keep], prefix[keep]
        return pa.table({
            "first": np.concatenate([first[at], first[head]]).view(np.int64),
            "second": np.concatenate([second[at], second[head]]).view(np.int64),
            "third": np.concatenate([third[at], np.zeros(len(head), np.uint64)]).view(np.int64),
            "n": np.concatenate([total, prefix])})

    return merge


def _score(a: str, left: str, right: str):
    """floor(1000000 a a / (left right)) in decimal arithmetic."""
    return F.expr(f"(cast(1000000 as decimal(7,0)) * cast({a} as decimal(15,0)) * cast({a} as decimal(15,0))) div "
                  f"(cast({left} as decimal(15,0)) * cast({right} as decimal(15,0)))")


def phrase_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, cover: int = 50,
                        top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two and three words of each language, best first.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut,
    ``n`` all words of the language; score = floor(1000000 a a / (l r)).  Words
    are compared with A-Z in lower case and phrases do not cross punctuation
    marks or line ends.  Phrases that occur fewer than ``least`` times are left
    out, as are pairs that lie inside a frequent triple with at least ``cover``
    percent of their count.

    A null or empty text has no words, a null language is ``und``, repeated
    rows count as often as they occur, and ties go to the smaller phrase by its
    UTF-8 bytes.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    language = F.coalesce(F.col(lang), F.lit("und"))
    texts = docs.select(language.alias("lang"), F.xxhash64(language).alias("lang_key"), F.col(text).cast("binary").alias("text"))
    words = stored(texts.mapInArrow(_count_words, "lang string, word string, key long, n long").groupBy(
        "lang", "word", "key").agg(F.sum("n").alias("n")), "word-counts")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    buckets = max(MIN_BUCKETS, -(-total // BUCKET_WORDS))
    # At most ``buckets`` words can have more than a bucket's share of all words.
    hot = words.where(F.col("n") > total // buckets).select("key", "n").collect()
    spread = Spread(buckets, total, {r.key: r.n for r in hot})
    counts = stored(texts.mapInArrow(_build_stripes(spread), STRIPES).groupBy("bucket").applyInArrow(
        _merge_stripes(spread, least), PHRASES), "phrase-counts")
    triples = counts.where("third != 0").withColumnRenamed("n", "a")
    pairs = counts.where("third = 0").groupBy("first", "second").agg(F.sum("n").alias("a")).where(F.col("a") >= least)

    covers = triples.select("first", "second", "a").union(triples.select("second", "third", "a")).groupBy(
        "first", "second").agg(F.max("a").alias("longer"))
    pairs = stored(pairs, "pairs")
    free = pairs.join(covers, ["first", "second"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < cover * F.col("a"))).drop("longer")

    def spelled(name: str) -> DataFrame:
        return words.where(F.col("n") >= least).select(
            F.col("key").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"{name}_n"), *(
                ["lang"] if name == "first" else []))

    two = free.join(spelled("first"), "first").join(spelled("second"), "second").select(
        "lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a",
        F.struct(_score("a", "first_n", "second_n").alias("score"), F.lit(1).alias("k"), F.col("first_n").alias("l"),
                 F.col("second_n").alias("r")).alias("cut"))
    head = pairs.withColumnRenamed("a", "head")
    tail = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("tail"))
    three = triples.join(head, ["first", "second"]).join(tail, ["second", "third"]).join(spelled("first"), "first").join(
        spelled("second"), "second").join(spelled("third"), "third").select(
        "lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a",
        F.least(*(F.struct(_score("a", left, right).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"),
                           F.col(right).alias("r")) for k, left, right in ((1, "first_n", "tail"), (2, "head", "third_n")))).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.union(three).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark, base: str) -> DataFrame:
    """The strongest two- and three-word phrases of each language of the documents."""
    return phrase_collocations(read_table(spark, base, "documents"))
