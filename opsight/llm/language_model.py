"""Scores of whole texts by a language model learned from the same corpus.

Learning encodes the training texts once and reads their subwords in Spark
tasks: to find the frequent ones and the kinds of text, to count how subwords
follow each other in each kind, and twice to train the attention weights, which
tasks improve on their own texts and Spark averages.
Scoring runs where the words are looked up: an exchange of word fingerprints
gives every group of documents the corpus count of each of its words, for
the word-frequency score that the model is compared with.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import read_table, ship_package
from . import key_exchange as kx
from .attention import Attention, LanguageModel, Subwords, opens_word, places, windows
from .quality import held_out
from .tables import stored
from .text_blocks import Runs, blocks, mix

KINDS = 8
PILES = 64
STARTS = 20
SLOTS = 1024
ROUNDS = 2
STEP = 512


def read_ranks(path: str) -> dict[bytes, int]:
    """A byte-pair vocabulary file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _slots(n: np.ndarray) -> np.ndarray:
    """Slot of each subword from its count: one for each of the SLOTS most frequent, one for all others; an end has the first."""
    n = n.copy()
    n[-1] = n.max() + 1
    slot_of = np.full(len(n), SLOTS, dtype=np.int64)
    top = np.argsort(-n, kind="stable")[:SLOTS]
    top = top[n[top] > 0]
    slot_of[top] = np.arange(len(top))
    slot_of[slot_of == SLOTS] = len(top)
    return slot_of


def _id_type(ranks: dict[bytes, int]) -> type:
    """The smallest type for the subwords of a vocabulary and the end."""
    return np.uint16 if len(ranks) < 1 << 16 else np.int32


def _stored_ids(texts: list[bytes], of: type) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids and positions of texts that were stored as ids of this type."""
    ids = np.frombuffer(b"".join(texts), of)
    return ids, np.cumsum([0, *map(len, texts)]) // ids.itemsize


def _words(ids: np.ndarray, offsets: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint of every word from its subwords, position of each text's first word with the total at the end)."""
    first = np.flatnonzero(opens[ids])
    after = np.append(first[1:], len(ids))
    # The last word of a text stops before the text's end.
    text = np.searchsorted(offsets, first, side="right")
    after = np.minimum(after, offsets[np.minimum(text, len(offsets) - 1)] - 1)
    return Runs(mix(ids.astype(np.uint64) + np.uint64(1))).of(first, after - first), np.searchsorted(first, offsets)


def _shares(ids: np.ndarray, offsets: np.ndarray, slot_of: np.ndarray, slots: int) -> np.ndarray:
    """Unit vectors of the texts: square roots of the shares of their slots."""
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    count = np.bincount(owner * slots + slot_of[ids], minlength=n * slots).reshape(n, slots)
    return np.sqrt(count / np.diff(offsets)[:, None]).astype(np.float32)


def _added(table: pa.Table) -> pa.Table:
    total = reduce(np.add, (np.frombuffer(w.as_py()) for w in table["w"]))
    return pa.table({"w": [total.tobytes()], "n": [sum(table["n"].to_pylist())]})


def _sum(parts: DataFrame) -> tuple[np.ndarray | None, int]:
    """Sum of the packed arrays ``w``, and of ``n``."""
    sums = parts.groupBy(F.pmod(F.xxhash64("w"), F.lit(16))).applyInArrow(_added, "w binary, n long").toArrow()
    return (_added(sums)["w"][0].as_py() if len(sums) else None), sum(sums["n"].to_pylist())


def _gathered(sums: np.ndarray, most: int, seed: int = 7) -> np.ndarray:
    """At most ``most`` sums of vectors that point the same way: spherical k-means on sums of unit vectors.

    A start is drawn with a chance that grows with what the vectors lose by the earlier ones.
    """
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), np.float32(1e-9))
    size, rng = np.linalg.norm(sums, axis=1), np.random.default_rng(seed)
    centres = [unit(sums.sum(0))]
    best = sums @ centres[0]
    while len(centres) < most:
        lost = np.where(size - best > 1e-5 * size, size - best, 0).astype(np.float64)
        if not lost.any():
            break
        centres.append(unit(sums[rng.choice(len(sums), p=lost / lost.sum())]))
        best = np.maximum(best, sums @ centres[-1])
    centres = np.array(centres)
    for _ in range(20):
        near = (sums @ centres.T).argmax(1)
        total = (near == np.arange(len(centres))[:, None]).astype(np.float32) @ sums
        before, centres = centres, np.where(total.any(1, keepdims=True), unit(total), centres)
        if np.allclose(before, centres, atol=1e-6):
            break
    return total[total.any(1)]


def _kinds(data: DataFrame, ids_of: Callable, slot_of: np.ndarray, slots: int) -> np.ndarray:
    """Centres of the kinds of text, from all texts in one reading.

    Tasks gather their texts in piles of similar ones, Spark gathers the piles of
    all tasks, and what is left, at most 16 * PILES sums, is gathered in KINDS,
    from STARTS starts of which the one with the most similar texts in each kind counts.
    """
    held = data.sparkSession.sparkContext.broadcast(slot_of)

    def pile(batches):
        piles, shares = [], []
        for batch in batches:
            texts = batch["ids"].to_pylist()
            for a, b in blocks(texts):
                shares.append(_shares(*ids_of(texts[a:b]), held.value, slots))
                if sum(map(len, shares)) >= 32 * PILES:
                    piles, shares = [*piles, _gathered(np.concatenate(shares), PILES)], []
                if len(piles) == 32:
                    piles = [_gathered(np.concatenate(piles), PILES)]
        if piles or shares:
            yield pa.RecordBatch.from_pydict({"w": [x.tobytes() for x in _gathered(np.concatenate(piles + shares), PILES)]})

    def joined(table: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(sorted(table["w"].to_pylist())), np.float32).reshape(-1, slots)

    piles = data.mapInArrow(pile, "w binary").groupBy(F.pmod(F.xxhash64("w"), F.lit(16))).applyInArrow(
        lambda table: pa.table({"w": [x.tobytes() for x in _gathered(joined(table), PILES)]}), "w binary").toArrow()
    if not len(piles):
        return np.full((1, slots), slots ** -0.5, dtype=np.float32)
    piles = joined(piles)
    sums = max((_gathered(piles, KINDS, seed) for seed in range(STARTS)), key=lambda sums: np.linalg.norm(sums, axis=1).sum())
    return sums / np.linalg.norm(sums, axis=1, keepdims=True)


def _follow_tables(code: np.ndarray, n: np.ndarray, slots: int, kinds: int) -> tuple[np.ndarray, Attention]:
    """Smoothed log probabilities [first slot * slots + second slot, kind] from counts by kind and slot pair.

    With them, attention weights that start from how typical each slot is for each kind.
    """
    count = np.zeros(kinds * slots * slots, dtype=np.float32)
    count[code] = n
    count = count.reshape(kinds, slots, slots)
    alone = count.sum(1, dtype=np.float64)
    share = np.log((alone.sum(1) + 1) / (alone.sum() + kinds))
    every = (alone.sum(0) + 0.5) / (alone.sum() + 0.5 * slots)
    alone = (alone + 50 * every) / (alone.sum(1, keepdims=True) + 50)
    spread = 1 + (count > 0).sum(2, keepdims=True).astype(np.float32)
    total = count.sum(2, keepdims=True) + spread
    count += spread * alone[:, None, :].astype(np.float32)
    count /= total
    odds = np.log(alone)
    attention = Attention.start((odds - odds.mean(0)).T, share - share.mean())
    np.log(count, out=count)
    return np.ascontiguousarray(count.transpose(1, 2, 0), dtype=np.float16).reshape(-1, kinds), attention


def lessons(texts: list[bytes], subwords: Callable, model: LanguageModel, turn: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The windows of all texts that a round learns from, mixed, at most STEP at a time.

    Rounds take turns along each text, so together they have every window once.
    """
    for a, b in blocks(texts):
        ids, offsets = subwords(texts[a:b])
        text, place = places(offsets)
        mine = np.random.default_rng(turn).permutation(np.flatnonzero(place % ROUNDS == turn))
        slots = model.slot_of[ids]
        for low in range(0, len(mine), STEP):
            some = mine[low:low + STEP]
            yield windows(slots, offsets, model.start, text[some], place[some])


def encoded(docs: DataFrame, key: str, text: str, learned: Column, home_bytes: int, ranks_held: Broadcast) -> DataFrame:
    """Every text once as subword ids, stored with its ``doc_id``, whether the model learns from it, and its ``home``.

    A home has consecutive texts of about ``home_bytes``.
    """
    ship_package(docs.sparkSession)

    def encode(batches):
        subwords, of, size = Subwords.shared(ranks_held.value), _id_type(ranks_held.value), 0
        for batch in batches:
            texts = batch["text"].to_pylist()
            for a, b in blocks(texts):
                ids, offsets = subwords(texts[a:b])
                ids = ids.astype(of)
                part = batch.slice(a, b - a)
                home = (part["part"][0].as_py() << 32) + size // home_bytes
                size += sum(map(len, texts[a:b]))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "learned": part["learned"], "home": pa.array([home] * (b - a), pa.int64()),
                    "ids": pa.array([ids[i:j].tobytes() for i, j in zip(offsets, offsets[1:])], pa.binary())})

    return stored(docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(learned, F.lit(False)).alias("learned"),
                              F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"),
                              F.spark_partition_id().alias("part")).mapInArrow(
        encode, "doc_id long, learned boolean, home long, ids binary"), "subwords")


def train(texts: DataFrame, key: str, text: str, ranks_held: Broadcast) -> tuple[Broadcast, Attention]:
    """Learn from every text of the table: the broadcast tables and the attention weights."""
    return learn(encoded(texts, key, text, F.lit(True), kx.HOME_BYTES, ranks_held), ranks_held.value)


def learn(data: DataFrame, ranks: dict[bytes, int]) -> tuple[Broadcast, Attention]:
    """Learn from texts stored as subword ``ids``.

    The frequent subwords, the kinds of text and all counts come from all
    texts.  Attention learns from every window of every text once, in ROUNDS rounds.
    """
    spark, end = data.sparkSession, len(ranks)
    data, ids_of = data.select("ids"), partial(_stored_ids, of=_id_type(ranks))

    def occurrences(batches):
        n = np.zeros(end + 1, dtype=np.int64)
        for batch in batches:
            n += np.bincount(ids_of(batch["ids"].to_pylist())[0], minlength=end + 1)
        yield pa.RecordBatch.from_pydict({"id": np.flatnonzero(n), "n": n[n > 0]})

    seen = data.mapInArrow(occurrences, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(end + 1, dtype=np.int64)
    n[seen["id"].to_numpy()] = seen["n"].to_numpy()
    slot_of = _slots(n)
    slots = int(slot_of.max()) + 1
    centres = _kinds(data, ids_of, slot_of, slots)
    kinds = len(centres)
    outline = spark.sparkContext.broadcast((slot_of, centres))

    def count(batches):
        slot_of, centres = outline.value
        pairs, rare = np.zeros(len(centres) * slots * slots, dtype=np.int32), np.zeros(len(slot_of), dtype=np.int64)
        for batch in batches:
            held = batch["ids"].to_pylist()
            for a, b in blocks(held):
                ids, offsets = ids_of(held[a:b])
                slot, owner = slot_of[ids], np.repeat(np.arange(b - a), np.diff(offsets))
                kind = (_shares(ids, offsets, slot_of, slots) @ centres.T).argmax(1)
                before = np.concatenate([[0], slot[:-1]])
                before[offsets[:-1]] = slot_of[-1]
                np.add.at(pairs, (kind[owner] * slots + before) * slots + slot, 1)
                rare += np.bincount(ids[slot == slots - 1], minlength=len(rare))
        code, other = np.flatnonzero(pairs), np.flatnonzero(rare)
        yield pa.RecordBatch.from_pydict({"code": pa.array(np.concatenate([code, -1 - other]), pa.int64()),
                                          "n": pa.array(np.concatenate([pairs[code], rare[other]]), pa.int64())})

    counts = data.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    code, n = counts["code"].to_numpy(), counts["n"].to_numpy()
    follow, attention = _follow_tables(code[code >= 0], n[code >= 0], slots, kinds)
    rare = np.where(slot_of == slots - 1, 0.5, 0.0)
    np.add.at(rare, -1 - code[code < 0], n[code < 0])
    rare = np.where(rare > 0, np.log10(np.maximum(rare, 1e-300) / max(rare.sum(), 0.5)), 0).astype(np.float32)
    held = spark.sparkContext.broadcast(LanguageModel(slot_of, rare, follow))
    for turn in range(ROUNDS):

        def improve(batches, turn=turn, start=attention.weights):
            model, memory, seen = held.value, {}, 0
            attention = Attention(dict(start))
            for batch in batches:
                for context, scored, real in lessons(batch["ids"].to_pylist(), ids_of, model, turn):
                    attention.learn(context, model.given(context, scored), real, memory)
                    seen += 1
            weights = np.concatenate([w.ravel() for w in attention.weights.values()]).astype(np.float64) * seen
            yield pa.RecordBatch.from_pydict({"w": [weights.tobytes()], "n": [seen]})

        total, seen = _sum(data.mapInArrow(improve, "w binary, n long"))
        if seen:
            flat, at = np.frombuffer(total) / seen, 0
            for name, w in attention.weights.items():
                attention.weights[name] = flat[at:at + w.size].reshape(w.shape).astype(np.float32)
                at += w.size
    return held, attention


def score_texts(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text",
                folds: int = 10) -> DataFrame:
    """Scores of all rows, learned from those whose id's checksum is not divisible by ``folds``.

    Columns: doc_id, held_out, n_tokens (words and the end), n_known (seen in
    training), train_tokens, base_score (smoothed word frequencies) and score
    (the model), both log10 probabilities.  A null text is empty; a row with
    a null id is never learned from; repeated rows are scored alike.
    """
    ranks_held = docs.sparkSession.sparkContext.broadcast(ranks)
    size = kx.text_bytes(docs, text)
    n_homes, buckets = kx.counts_for(size)
    texts = encoded(docs, key, text, ~held_out(key, folds), max(1, size // n_homes), ranks_held)
    held, attention = learn(texts.where("learned"), ranks)
    ids_of, opens = partial(_stored_ids, of=_id_type(ranks)), opens_word(ranks)

    def words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets, n = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
        for a, b in blocks(texts):
            h, bounds = _words(*ids_of(texts[a:b]), opens)
            hashes.append(h)
            offsets.append(bounds[1:] + n)
            n += len(h)
        return np.concatenate(hashes), np.concatenate(offsets)

    def send(batches):
        for batch in batches:
            homes = batch["home"].to_numpy()
            edges = [0, *np.flatnonzero(np.diff(homes)) + 1, len(homes)]
            for a, b in zip(edges, edges[1:]):
                if a < b:
                    part = batch.slice(a, b - a)
                    hashes, offsets = words(part["ids"].to_pylist())
                    kinds, at = np.unique(hashes, return_inverse=True)
                    n = np.bincount(at[np.repeat(part["learned"].to_numpy(zero_copy_only=False), np.diff(offsets))], minlength=len(kinds))
                    yield from kx.pack(int(homes[a]), kinds, n.astype(np.uint32), buckets).to_batches()

    def answer(table: pa.Table) -> pa.Table:
        home, keys, n = kx.unpack(table, "home", np.uint32, buckets)
        _, at = np.unique(keys, return_inverse=True)
        total = np.bincount(at, weights=n)
        out = kx.reply(table["bucket"][0].as_py(), home, keys, total[at].astype(np.int64), buckets)
        return out.append_column("words", pa.array([int(total.sum())] * len(out), pa.int64())).append_column(
            "kinds", pa.array([int((total > 0).sum())] * len(out), pa.int64()))

    sent = texts.select("home", "learned", "ids").mapInArrow(send, kx.SENT)
    replies = stored(sent.groupBy("bucket").applyInArrow(answer, kx.REPLY + ", words long, kinds long"), "word-counts")
    seen = replies.groupBy("bucket").agg(F.first("words").alias("w"), F.first("kinds").alias("k")).agg(
        F.sum("w"), F.sum("k")).first()
    ends = texts.where("learned").count()
    n_train, n_kinds = (seen[0] or 0) + ends, (seen[1] or 0) + (ends > 0)
    below = np.log10(n_train + 0.1 * (n_kinds + 1))

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        texts = table["ids"].to_pylist()
        hashes, offsets = words(texts)
        kinds, at = np.unique(hashes, return_inverse=True)
        count = kx.look_up(kinds, replies, np.int64, 0, buckets)[at]
        owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
        total = lambda x: np.bincount(owner, weights=x, minlength=len(texts))
        return pa.table({
            "doc_id": table["doc_id"], "held_out": pc.invert(table["learned"]),
            "n_tokens": np.diff(offsets) + 1, "n_known": total(count > 0).astype(np.int64) + int(ends > 0),
            "train_tokens": np.full(len(texts), n_train, dtype=np.int64),
            "base_score": total(np.log10(count + 0.1) - below) + np.log10(ends + 0.1) - below,
            "score": held.value.score(texts, ids_of, attention)})

    return texts.groupBy("home").cogroup(replies.select("to_home", "bucket", "keys", "extra").groupBy(
        "to_home")).applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                        "base_score double, score double")


def document_scores(spark, base: str) -> DataFrame:
    """Language-model score of every document next to its word-frequency score."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return score_texts(read_table(spark, base, "documents"), ranks)
