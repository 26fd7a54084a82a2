"""Text quality by similarity-weighted votes of labelled neighbours.

Every text becomes a vector of its words (hashed into columns and weighted by
their rarity among the labelled texts), of letter-form pairs (how classes of
characters follow each other) and of repetition measures.  A principal-axis
rotation fitted on the labelled texts turns these into short latent vectors.  The
labelled vectors are broadcast; their number is bounded by ``labelled``, so
the broadcast is too.  Each document is compared with all of them in blocks
of exact cosine products, and its nearest neighbours vote with their
similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import read_table, ship_package
from .text_blocks import Runs, blocks, run_starts, word_hashes

LABELLED = 4000
LATENT = 48
NEIGHBOURS = 25
ROWS = 256
CLASSES = 32
LAGS = (1, 2, 3, 4, 6, 8)
# Of words against letter forms and repetition, which tell more about quality.
WORD_WEIGHT = 0.5


def _character_classes() -> np.ndarray:
    """Class of each byte: nine groups of small letters, then capitals, digits, blanks, marks, other alphabets."""
    kind = np.full(256, 31, dtype=np.int64)
    for i, letter in enumerate(b"abcdefghijklmnopqrstuvwxyz"):
        kind[letter] = i % 9
    kind[65:91], kind[48:58], kind[128:], kind[10], kind[32] = 9, 10, 11, 12, 13
    for i, mark in enumerate(b".,!?|#$%&*\"'-:;_="):
        kind[mark] = 14 + i
    return kind


_CLASS = _character_classes()
TERMS = 1024
FORMS = CLASSES * CLASSES + len(LAGS) + 2
FEATURES = FORMS + TERMS


def text_features(texts: list[bytes | None]) -> np.ndarray:
    """One row per text: square roots of the shares of each pair of classes, kind of repetition and hashed word."""
    out = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for a, b in blocks(texts):
        part = texts[a:b]
        for i, text in enumerate(part, a):
            if text:
                kind = _CLASS[np.frombuffer(text, dtype=np.uint8)]
                pairs = np.bincount(kind[:-1] * CLASSES + kind[1:], minlength=CLASSES * CLASSES)
                out[i, :CLASSES * CLASSES] = pairs / max(1, len(kind) - 1)
        words, offsets = word_hashes(part, lower=True)
        n = np.maximum(np.diff(offsets), 1)
        owner = np.repeat(np.arange(len(part)), np.diff(offsets))
        column = owner * TERMS + (words % np.uint64(TERMS)).astype(np.int64)
        out[a:b, FORMS:] = np.bincount(column, minlength=len(part) * TERMS).reshape(len(part), TERMS) / n[:, None]
        for j, lag in enumerate(LAGS):
            same = (words[lag:] == words[:-lag]) & (owner[lag:] == owner[:-lag])
            out[a:b, CLASSES * CLASSES + j] = np.bincount(owner[lag:][same], minlength=len(part)) / n
        for j, width in enumerate((1, 3)):
            start, text_of = run_starts(offsets, width)
            keys = Runs(words).of(start, width)
            order = np.lexsort((text_of, keys))
            again = (keys[order][1:] == keys[order][:-1]) & (text_of[order][1:] == text_of[order][:-1])
            out[a:b, CLASSES * CLASSES + len(LAGS) + j] = np.bincount(
                text_of[order][1:][again], minlength=len(part)) / n
    return np.sqrt(out)


@dataclass
class Neighbours:
    """Labelled latent vectors and the rotation that makes a text comparable with them."""

    weight: np.ndarray
    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, features: np.ndarray) -> np.ndarray:
        at = (features * self.weight - self.mean) @ self.axes
        return at / np.maximum(np.linalg.norm(at, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Share of the neighbours' votes for label 1, between 0 and 1."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        k = min(NEIGHBOURS, len(self.labels))
        near = self.latent(text_features(texts)) @ self.vectors.T
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, top, 1), 1e-6).astype(np.float64) ** 4
        return np.clip((weight * self.labels[top]).sum(1) / weight.sum(1), 0, 1)


def fit_neighbours(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "quality", labelled: int = LABELLED) -> Neighbours:
    """Learn from at most ``labelled`` labelled documents, picked by a hash of their id.

    Rows with a null id or label are not used.  Without any labelled document
    every text scores 0.5.
    """
    picked = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).dropna().distinct().orderBy(
        F.xxhash64("id"), "id", "label").limit(labelled)
    features = F.arrow_udf(lambda texts: pa.array([f.tobytes() for f in text_features(texts.to_pylist())],
                                                  pa.binary()), "binary")
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text")).join(
        F.broadcast(picked), "id").select("id", "label", features("text").alias("f")).orderBy("id", "label", "f").toArrow()
    x = np.frombuffer(b"".join(rows["f"].to_pylist()), dtype=np.float32).reshape(-1, FEATURES)
    if not len(x):
        empty = np.zeros((0, 0), dtype=np.float32)
        return Neighbours(empty, empty, empty, empty, np.zeros(0))
    weight = np.ones(FEATURES, dtype=np.float32)
    weight[FORMS:] = WORD_WEIGHT * np.log((1 + len(x)) / (1 + (x[:, FORMS:] > 0).sum(0)))
    weighted = x * weight
    mean = weighted.mean(0)
    _, axes = np.linalg.eigh((weighted - mean).T @ (weighted - mean))
    model = Neighbours(weight, mean, axes[:, -LATENT:].astype(np.float32), np.zeros(0), rows["label"].to_numpy().astype(float))
    model.vectors = model.latent(x)
    return model


def quality_score(model: Neighbours, spark) -> Column:
    """A function of a text column; null and empty texts are scored like any other."""
    held = spark.sparkContext.broadcast(model)

    def scores(texts: pa.Array) -> pa.Array:
        parts = [held.value.score(texts.slice(low, ROWS).to_pylist()) for low in range(0, len(texts), ROWS)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    score = F.arrow_udf(scores, "double")
    return lambda text: score(F.coalesce(F.col(text).cast("binary"), F.lit(b"")))


def held_out(key: str, folds: int) -> Column:
    """Rows never learned from: the id's checksum is divisible by ``folds``, or the id is null."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 0, F.lit(True))


def document_quality(spark, base: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    ship_package(spark)
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    score = quality_score(fit_neighbours(docs, labels.where(~held_out("doc_id", 5))), spark)
    return docs.select("doc_id", held_out("doc_id", 5).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))
