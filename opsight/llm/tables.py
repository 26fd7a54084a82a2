"""Intermediate tables of multi-step jobs, written to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result once and read it back, so later steps neither repeat nor lose it."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def some_texts(df: DataFrame, key: str, text: str, most: int) -> list[bytes]:
    """At most ``most`` non-empty texts, picked by a hash of their id, as UTF-8 bytes."""
    picked = df.where(F.octet_length(text) > 0).select(F.col(key).alias("id")).distinct().orderBy(
        F.xxhash64("id"), "id").limit(most)
    rows = df.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text")).join(F.broadcast(picked), "id")
    return [bytes(r[0]) for r in rows.where("octet_length(text) > 0").orderBy("id", "text").select("text").limit(
        most).collect()]
