"""Which fingerprints do documents share?  An exchange between groups of documents.

Documents are spread over *homes* of a few megabytes of text.  A home sends
each of its distinct fingerprints once, packed by fingerprint *bucket*; a
bucket sees every home's copy and answers the homes whose fingerprints occur
elsewhere.  A fingerprint found in a third of all documents thus reaches its
bucket at most once per home, and rows between stages are packed arrays.
The number of homes and buckets grows with the text, so no group outgrows a
task.  Inside a bucket a fingerprint is its quotient by the number of buckets,
which fits in seven bytes.  Packed keys are stored as steps from one to the
next, byte by byte: of ascending keys the highest bytes are nearly all zero and
take no room once Spark compresses the rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOME_BYTES = 12 << 20
MIN_HOMES = 96
MIN_BUCKETS = 256
SENT = "home long, bucket long, keys binary, extra binary"
REPLY = "to_home long, bucket long, keys binary, extra binary"


def text_bytes(docs: DataFrame, text: str) -> int:
    return docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0


def counts_for(size: int) -> tuple[int, int]:
    """Numbers of homes and buckets for so many bytes of text."""
    parts = math.ceil(size / HOME_BYTES)
    return max(MIN_HOMES, parts), max(MIN_BUCKETS, parts)


def group_counts(docs: DataFrame, text: str) -> tuple[int, int]:
    """Numbers of homes and buckets for the text of a table."""
    return counts_for(text_bytes(docs, text))


def shortened(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Keys with a quotient of 32 bits, for exchanges that may take a few different fingerprints for one.

    A bucket holds the keys of a few megabytes of text at any size of the table, so
    about one key in 2,000 has the short key of another one.
    """
    n = np.uint64(buckets)
    return (keys // n & np.uint64((1 << 32) - 1)) * n + keys % n


def _packed(quotients: np.ndarray) -> bytes:
    """Steps between quotients below 2**56, modulo 2**56: all lowest bytes first, all highest last."""
    steps = np.diff(quotients, prepend=np.uint64(0))
    return steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7].T.tobytes()


def _quotients(packed: bytes) -> np.ndarray:
    steps = np.zeros((len(packed) // 7, 8), dtype=np.uint8)
    steps[:, :7] = np.frombuffer(packed, dtype=np.uint8).reshape(7, -1).T
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64) & np.uint64((1 << 56) - 1)


def at_home(docs: DataFrame, key: str, text: str, homes: int) -> DataFrame:
    """``doc_id`` (long), ``text`` (UTF-8 bytes) and ``home`` of every row."""
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")).withColumn(
        "home", F.pmod(F.xxhash64("doc_id", "text"), F.lit(homes)))


def _planes(values: np.ndarray) -> bytes:
    """All lowest bytes first, all highest last, as for the keys: small numbers take little room once compressed."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _values(planes: bytes, dtype) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T.copy(order="C").view(dtype).ravel()


def _rows(name: str, groups: np.ndarray, keys: np.ndarray, extra: np.ndarray, other: tuple, buckets: int) -> pa.Table:
    """One packed row for each group number (already in order), with one more constant column."""
    present, first = np.unique(groups, return_index=True)
    ends = [*first[1:], len(groups)]
    quotients = keys // np.uint64(buckets)
    return pa.table({name: pa.array(present, pa.int64()), other[0]: pa.array([other[1]] * len(present), pa.int64()),
                     "keys": pa.array([_packed(quotients[a:b]) for a, b in zip(first, ends)], pa.binary()),
                     "extra": pa.array([_planes(extra[a:b]) for a, b in zip(first, ends)], pa.binary())})


def pack(home: int, keys: np.ndarray, extra: np.ndarray, buckets: int) -> pa.Table:
    """One row for each bucket with its keys, in the given order, and a value for each key."""
    bucket = keys % np.uint64(buckets)
    bucket = bucket.astype(np.uint16 if buckets < 1 << 16 else np.int64)
    order = np.argsort(bucket, kind="stable")
    return _rows("bucket", bucket[order], keys[order], extra[order], ("home", home), buckets).select(
        ["home", "bucket", "keys", "extra"])


def unpack(table: pa.Table, group: str, dtype, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group number of each key, keys, values) from packed rows."""
    packed = table["keys"].to_pylist()
    sizes = [len(k) // 7 for k in packed]
    quotients = np.concatenate([np.zeros(0, np.uint64), *map(_quotients, packed)])
    bucket = np.repeat(np.asarray(table["bucket"].to_pylist(), dtype=np.uint64), sizes)
    return (np.repeat(np.asarray(table[group].to_pylist(), dtype=np.int64), sizes),
            quotients * np.uint64(buckets) + bucket,
            np.concatenate([np.zeros(0, dtype), *[_values(x, dtype) for x in table["extra"].to_pylist()]]))


def reply(bucket: int, homes: np.ndarray, keys: np.ndarray, extra: np.ndarray, buckets: int) -> pa.Table:
    """Rows that go back: one for each home."""
    order = np.argsort(homes, kind="stable")
    return _rows("to_home", homes[order], keys[order], extra[order], ("bucket", bucket), buckets)


def look_up(wanted: np.ndarray, table: pa.Table, dtype, missing, buckets: int) -> np.ndarray:
    """Value replied for each wanted key, or ``missing``."""
    _, keys, extra = unpack(table, "to_home", dtype, buckets)
    if not len(keys):
        return np.full(len(wanted), missing, dtype=dtype)
    order = np.argsort(keys)
    keys, extra = keys[order], extra[order]
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, extra[at], np.asarray(missing, dtype=dtype))
