"""Removal of word passages that an earlier document already holds.

Every window of ``width`` consecutive words gets a Rabin-Karp fingerprint.
A window is repeated when the same fingerprint starts in a document with a
smaller id; overlapping repeated windows merge into maximal intervals, which
are cut out.  Windows are judged on the input text, so the result does not
depend on the order of work.

Defined results: a null or empty text has no words; a text shorter than the
window loses nothing; rows with equal ids never remove each other's words;
a null id counts as larger than every other.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import read_table, ship_package
from . import key_exchange as kx
from .text_blocks import Runs, blocks, run_starts, word_hashes

NO_ID = np.iinfo(np.int64).max
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string, removed array<array<int>>"


def _by_id(table: pa.Table) -> tuple[np.ndarray, list, list]:
    """Ids in ascending order (null last), with the original ids and texts in that order."""
    given = table["doc_id"].to_pylist()
    ids = np.asarray([NO_ID if i is None else i for i in given], dtype=np.int64)
    order = np.argsort(ids, kind="stable")
    texts = table["text"].to_pylist()
    return ids[order], [given[i] for i in order], [texts[i] for i in order]


def _windows(texts: list, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(fingerprint, text index, first word) of every window and the first word of every text."""
    keys, owners, firsts, offsets, words = [], [], [], [np.zeros(1, dtype=np.int64)], 0
    for a, b in blocks(texts):
        h, bounds = word_hashes(texts[a:b], lower=False)
        start, owner = run_starts(bounds, width)
        keys.append(Runs(h).of(start, width))
        owners.append(owner + a)
        firsts.append(start + words)
        offsets.append(bounds[1:] + words)
        words += len(h)
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), offsets[0]
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(firsts), np.concatenate(offsets)


def _first_owner(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions of each key's first occurrence, smallest id that has the key, for every position)."""
    order = np.argsort(keys, kind="stable")
    in_order = keys[order]
    new = np.concatenate([[True], in_order[1:] != in_order[:-1]]) if len(keys) else np.zeros(0, bool)
    first = order[new]
    least = np.empty(len(keys), dtype=np.int64)
    least[order] = ids[first][np.cumsum(new) - 1]
    return first, least


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 13,
                             with_text: bool = True) -> DataFrame:
    """Each row's id, word counts, digest of the kept words, kept text and removed word intervals.

    ``removed`` lists [first word, end) pairs; ``kept_text`` (null unless
    ``with_text``) joins the kept words by one space.
    """
    ship_package(docs.sparkSession)
    n_homes, buckets = kx.group_counts(docs, text)
    homes = kx.at_home(docs, key, text, n_homes)

    def send(table: pa.Table) -> pa.Table:
        ids, _, texts = _by_id(table)
        keys, owner, _, _ = _windows(texts, width)
        first, _ = _first_owner(keys, ids[owner])
        first.sort()
        return kx.pack(table["home"][0].as_py(), keys[first], ids[owner[first]], buckets)

    def answer(table: pa.Table) -> pa.Table:
        home, keys, ids = kx.unpack(table, "home", np.int64, buckets)
        order = np.lexsort((ids, keys))
        home, keys, ids = home[order], keys[order], ids[order]
        _, least = _first_owner(keys, ids)
        later = least < ids
        return kx.reply(table["bucket"][0].as_py(), home[later], keys[later], least[later], buckets)

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        ids, given, texts = _by_id(table)
        keys, owner, start, offsets = _windows(texts, width)
        own = ids[owner]
        _, least = _first_owner(keys, own)
        elsewhere = kx.look_up(keys, replies, np.int64, NO_ID, buckets)
        repeated = start[np.minimum(least, elsewhere) < own]
        covered = np.zeros(offsets[-1] + 1, dtype=np.int32)
        covered[repeated] += 1
        covered[repeated + width] -= 1
        covered = np.cumsum(covered[:-1]) > 0
        out = []
        for i, text_ in enumerate(texts):
            words, gone = (text_ or b"").split(), covered[offsets[i]:offsets[i + 1]]
            n_gone = int(gone.sum())
            spans = []
            if n_gone:
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
                spans = edges.reshape(-1, 2).tolist()
                kept = b" ".join(compress(words, (~gone).tolist()))
            else:
                kept = b" ".join(words)
            out.append((given[i], len(words), n_gone, hashlib.sha256(kept).hexdigest(),
                        kept.decode() if with_text else None, spans))
        columns = list(zip(*out)) or [[]] * 6
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.list_(pa.int32())))
        names = ("doc_id", "n_words", "n_removed", "kept_sha256", "kept_text", "removed")
        return pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)})

    sent = homes.groupBy("home").applyInArrow(send, kx.SENT)
    replies = sent.groupBy("bucket").applyInArrow(answer, kx.REPLY)
    return homes.groupBy("home").cogroup(replies.groupBy("to_home")).applyInArrow(cut, RESULT)


def passage_removal(spark, base: str) -> DataFrame:
    """Words removed from every document because an earlier one has the same 13 words in a row."""
    return remove_repeated_passages(read_table(spark, base, "documents"), with_text=False).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")
