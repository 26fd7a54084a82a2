"""How two tokenizers cut the same texts: groups of tokens with common ends, and links between overlapping tokens.

Spark deals the documents to homes of a few megabytes.  A home works on Arrow
arrays throughout:

1. Texts are cut before a space that follows a visible character.  No token
   of either tokenizer crosses such a place, so each distinct chunk is encoded
   and aligned once.
2. The chunks' token lists are flattened, with their parent indices; sums of
   byte lengths along the flat arrays say where every token ends.
3. Hash joins on these ends align the two token sequences: an end that both
   have closes a group, and each stretch between two ends is one link.
4. ``Table.group_by`` counts the linked id pairs of the home.  Spark adds the
   counts up over all homes and sends every home the totals of its own pairs.
5. Sums over the chunks of each document give its row.
"""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import read_table, ship_package
from . import key_exchange as kx
from .tables import stored
from .text_blocks import blocks

# How byte-level vocabularies split texts before merging bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PAIRS = "home long, a int, b int, n long"
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 28, 29, 30, 31, 32])
_LOADED: dict[str, "Tokenizers"] = {}


def _byte_of_sign() -> dict[str, int]:
    """The sign that stands for each byte in byte-level vocabularies: itself if visible, else from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """Both encoders with the bytes of every token; built once in each worker process."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        model = json.loads(byte_level)
        special = {t["id"] for t in model["added_tokens"]}
        sign = _byte_of_sign()
        ranks = {bytes(sign[c] for c in token): i for token, i in model["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        size = self.b.get_piece_size()
        names = [self.b.id_to_piece(i) for i in range(size)]
        self.spaces_lead = not any("▁" in name.lstrip("▁") for name in names)
        bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            bytes_a[i] = token
        bytes_b = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                   for i, name in enumerate(names)]
        self.bytes = pa.array(bytes_a, pa.large_binary()), pa.array(bytes_b, pa.large_binary())
        self.labels = pa.array([b"%d%c" % (i, end) for i in range(max(len(bytes_a), size)) for end in b",|;"], pa.large_binary())

    def encode(self, chunks: list[str]) -> tuple[pa.Array, pa.Array]:
        """Token ids of chunks that start with a space, which the piece tokenizer adds by itself."""
        ids = pa.list_(pa.int32())
        return (pa.array([self.a.encode_ordinary(c) for c in chunks], ids),
                pa.array(self.b.encode([c[1:] for c in chunks], num_threads=1) if chunks else [], ids))


def _loaded(files: tuple[bytes, bytes]) -> Tokenizers:
    key = hashlib.sha256(files[0] + files[1]).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = Tokenizers(*files)
    return _LOADED[key]


def _cut(texts: list[bytes], spaces_lead: bool) -> tuple[pa.Array, np.ndarray]:
    """(chunks of all texts with a space before each text, position of each text's first chunk and the total)."""
    body = b"".join([b" " + t if t else b"" for t in texts])
    raw = np.frombuffer(body, dtype=np.uint8)
    first = np.cumsum([0] + [len(t) + 1 if t else 0 for t in texts])
    start = np.zeros(len(raw) + 1, dtype=bool)
    if spaces_lead and len(raw) > 3:
        before = raw[:-1]
        # The last byte of a white-space character beyond ASCII: those begin with C2 or with E1 to E3.
        wide = before >= 128
        wide[1:] &= (before[:-1] == 0xC2) | np.concatenate([[False], (before[:-2] >= 0xE1) & (before[:-2] <= 0xE3)])
        start[1:-1] = (raw[1:] == 32) & ~_SPACE[before] & ~wide
        # Spaces at the end of a text stay with its last word.
        last = np.asarray([a + 1 + len(t.rstrip(b" ")) for a, t in zip(first.tolist(), texts) if t], dtype=np.int64)
        start[last] = False
    start[first] = True
    offsets = np.flatnonzero(start)
    chunks = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(body)])
    return chunks, np.searchsorted(offsets, first)


def _joined(parts: pa.Array, ends: np.ndarray) -> pa.Array:
    """Neighbouring binary values joined into longer ones; ``ends`` counts the values up to each."""
    offsets = np.frombuffer(parts.buffers()[1], dtype=np.int64)[parts.offset:parts.offset + len(parts) + 1]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(offsets[ends]), parts.buffers()[2]])


class Aligned:
    """Distinct chunks of some texts, encoded by both tokenizers and aligned."""

    def __init__(self, texts: list[bytes | None], tools: Tokenizers):
        self.texts = [t or b"" for t in texts]
        chunks, self.first = _cut(self.texts, tools.spaces_lead)
        coded = chunks.dictionary_encode()
        self.chunk, distinct = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
        lists = tools.encode(distinct.cast(pa.large_string()).to_pylist())
        same = np.ones(len(distinct), dtype=bool)
        for ids, bytes_of in zip(lists, tools.bytes):
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))]).astype(np.int64)
            same &= pc.equal(_joined(bytes_of.take(pc.list_flatten(ids)), ends), distinct).to_numpy(zero_copy_only=False)
        wrong = np.concatenate([[0], np.cumsum(~same[self.chunk])])
        self.whole = (wrong[self.first[1:]] == wrong[self.first[:-1]]) & (np.diff(self.first) > 0)
        self.n_chunks = len(distinct)
        sides = []
        for name, ids, bytes_of in zip("ab", lists, tools.bytes):
            ids = pc.if_else(pa.array(same), ids, pa.scalar([], ids.type))
            flat = pc.list_flatten(ids)
            end = pc.cumulative_sum(pc.binary_length(bytes_of.take(flat)).cast(pa.int64()))
            sides.append(pa.table({"end": end, name: flat, f"chunk_{name}": pc.list_parent_indices(ids).cast(pa.int64())}))
        self.a, self.b = sides
        both = self.a.join(self.b, "end", join_type="full outer", use_threads=False).sort_by("end")
        closes = pc.and_(pc.is_valid(both["a"]), pc.is_valid(both["b"]))
        self.ends = both["end"].filter(closes).to_numpy()
        self.links = pa.table({"a": pc.fill_null_backward(both["a"]), "b": pc.fill_null_backward(both["b"]),
                               "chunk": pc.coalesce(both["chunk_a"], both["chunk_b"])})

    def pairs(self) -> pa.Table:
        """Id pairs with the number of their links in the texts that both tokenizers render in full."""
        used = np.bincount(self.chunk[np.repeat(self.whole, np.diff(self.first))], minlength=self.n_chunks)
        counted = self.links.append_column("n", pa.array(used[self.links["chunk"].to_numpy()]))
        return counted.filter(pc.greater(counted["n"], 0)).group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")])

    def groups(self, labels: pa.Array) -> pa.Array:
        """The groups of each distinct chunk as text, each closed by a semicolon."""
        (group_a, a), (group_b, b) = ((np.searchsorted(self.ends, t["end"].to_numpy()), t[name].to_numpy().astype(np.int64))
                                      for name, t in (("a", self.a), ("b", self.b)))
        order = np.empty(len(a) + len(b), dtype=np.int64)
        for at, ids, group, close in ((np.searchsorted(group_b, group_a), a, group_a, 1),
                                      (np.searchsorted(group_a, group_b, "right"), b, group_b, 2)):
            last = np.append(group[1:] != group[:-1], True)[:len(group)]
            order[np.arange(len(ids)) + at] = ids * 3 + last * close
        return _joined(labels.take(pa.array(order)), np.concatenate([[0], np.cumsum(self.per_chunk("a") + self.per_chunk("b"))]))

    def per_chunk(self, what: str, weight: np.ndarray | None = None) -> np.ndarray:
        """Number of tokens, or sum of a value of the links, of each distinct chunk."""
        if what == "link":
            at = self.links["chunk"].to_numpy()
            total = np.zeros(self.n_chunks, dtype=np.int64)
            np.add.at(total, at, 1 if weight is None else weight)
            return total
        return np.bincount(getattr(self, what)[f"chunk_{what}"].to_numpy(), minlength=self.n_chunks)


def _document_rows(ids: pa.ChunkedArray, texts: list, totals: pa.Table, tools: Tokenizers) -> pa.Table:
    found = Aligned(texts, tools)
    links = found.links.append_column("at", pa.array(np.arange(len(found.links)))).join(
        totals, ["a", "b"], join_type="left outer", use_threads=False).sort_by("at")
    closing = found.a.filter(pc.is_in(found.a["end"], pa.array(found.ends)))
    values = {"n_a": found.per_chunk("a"), "n_b": found.per_chunk("b"),
              "n_groups": np.bincount(closing["chunk_a"].to_numpy(), minlength=found.n_chunks),
              "n_links": found.per_chunk("link"),
              "n_best": found.per_chunk("link", links["best"].fill_null(False).to_numpy().astype(np.int64)),
              "count_sum": found.per_chunk("link", links["total"].fill_null(0).to_numpy())}
    out = {"doc_id": ids}
    for name, value in values.items():
        sums = np.concatenate([[0], np.cumsum(value[found.chunk])])
        out[name] = pa.array(np.where(found.whole, sums[found.first[1:]] - sums[found.first[:-1]], 0), pa.int64())
    strings, digests = found.groups(tools.labels), []
    for a, b in blocks(found.texts):
        part = strings.take(pa.array(found.chunk[found.first[a]:found.first[b]]))
        body, ends = memoryview(part.buffers()[2] or b""), np.frombuffer(part.buffers()[1], dtype=np.int64)
        for i in range(a, b):
            low, high = ends[found.first[i] - found.first[a]], ends[found.first[i + 1] - found.first[a]]
            digests.append(hashlib.sha256(body[low:high - 1]).hexdigest() if found.whole[i] else "")
    return pa.table(out | {"groups_sha256": pa.array(digests, pa.string())})


def align_tokenizers(docs: DataFrame, byte_level: bytes, pieces: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its tokens, groups and links under both tokenizers.

    ``byte_level`` is the content of a byte-level vocabulary in JSON (A) and
    ``pieces`` that of a piece model (B).  ``n_best`` counts links whose id pair
    is the most frequent one of its B id in the whole corpus, ties included;
    ``count_sum`` adds up the corpus counts of the pairs over all links.
    ``groups_sha256`` digests the groups in order, as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one that either tokenizer does not give back byte
    for byte, has no tokens: its numbers are 0 and its digest is empty.  Every
    row counts, repeated ones too.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = spark.sparkContext.broadcast((byte_level, pieces))
    n_homes, _ = kx.group_counts(docs, text)
    homes = kx.at_home(docs, key, text, n_homes)

    def count(table: pa.Table) -> pa.Table:
        pairs = Aligned(table["text"].to_pylist(), _loaded(files.value)).pairs()
        return pa.table({"home": pa.array(np.full(len(pairs), table["home"][0].as_py())), "a": pairs["a"], "b": pairs["b"],
                         "n": pairs["n_sum"]})

    def describe(table: pa.Table, totals: pa.Table) -> pa.Table:
        return _document_rows(table["doc_id"], table["text"].to_pylist(), totals.select(["a", "b", "total", "best"]), _loaded(files.value))

    counts = homes.groupBy("home").applyInArrow(count, PAIRS)
    totals = stored(counts.withColumn("total", F.sum("n").over(Window.partitionBy("a", "b"))).drop("n"), "pair-totals")
    # One row for each id of B at most, so the size is bounded by its vocabulary.
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    answers = totals.join(F.broadcast(highest), "b").select("home", "a", "b", "total", (F.col("total") == F.col("highest")).alias("best"))
    return homes.groupBy("home").cogroup(answers.groupBy("home")).applyInArrow(describe, RESULT)


def document_alignment(spark, base: str, folder: str | None = None) -> DataFrame:
    """Alignment of the byte-level and the piece tokenizer of a folder (``TOKENIZER_DIR``) over all documents."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), "rb") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return align_tokenizers(read_table(spark, base, "documents"), a.read(), b.read())
