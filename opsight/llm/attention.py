"""A small causal self-attention language model over subword ids, in NumPy.

Frequent subwords have a slot each, all others share one.  Kinds of text
(languages, layouts) have tables of how slots follow each other, counted on
the corpus.  Self-attention over the subwords before a position decides how
much each table counts there, so the probabilities of all next subwords sum
to one.  Texts are cut into overlapping windows: the first half of a window
is context, the second half is scored, and so every subword is scored once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np

from .text_blocks import blocks, word_spans

HALF = 16
WIDTH = 16
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OTHER_SPACE = re.compile(r"[^\S ]")
CACHED_WORDS = 600_000
_ENCODERS: dict[int, Subwords] = {}


def opens_word(ranks: dict[bytes, int]) -> np.ndarray:
    """For each subword id, and last the end of a text: does it begin with a space, as only the first one of a word does?"""
    opens = np.zeros(len(ranks) + 1, dtype=bool)
    opens[[i for token, i in ranks.items() if token[:1] == b" "]] = True
    return opens


class Subwords:
    """Subword ids of words, each word encoded with a space before it; frequent words are looked up."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.encoder = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = len(ranks)
        self.opens = opens_word(ranks)
        self.clear()

    @classmethod
    def shared(cls, ranks: dict[bytes, int]) -> Subwords:
        """One instance for each worker process and size of vocabulary."""
        if len(ranks) not in _ENCODERS:
            _ENCODERS[len(ranks)] = cls(ranks)
        return _ENCODERS[len(ranks)]

    def clear(self) -> None:
        # Known words by ascending fingerprint, with the place and number of their subwords; 0 stands for a text's end.
        self.known, self.first, self.sizes = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.ones(1, np.int64)
        self.flat = np.full(1, self.end, np.int32)

    def _add(self, hashes: np.ndarray, words: list[bytes]) -> None:
        line = " " + b" ".join(words).decode()
        if OTHER_SPACE.search(line):
            # Such a space could be cut together with the one before the next word.
            ids = np.array([i for word in words for i in self.encoder.encode_ordinary(" " + word.decode())], np.int32)
        else:
            ids = np.array(self.encoder.encode_ordinary(line), np.int32)
        first = np.flatnonzero(self.opens[ids])
        n, at = np.diff(first, append=len(ids)), np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.first = np.insert(self.first, at, len(self.flat) + first)
        self.sizes = np.insert(self.sizes, at, n)
        self.flat = np.concatenate([self.flat, ids])

    def __call__(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """(subword ids of all texts in lower case, each followed by the end; positions of the texts with the total)."""
        if len(self.known) > CACHED_WORDS:
            self.clear()
        hashes, offsets, raw, starts, ends = word_spans(texts, lower=True)
        kinds, word = np.unique(hashes, return_inverse=True)
        at = np.searchsorted(self.known, kinds)
        new = np.flatnonzero(self.known.take(at, mode="clip") != kinds)
        if len(new):
            seen = np.zeros(len(kinds), np.int64)
            seen[word] = np.arange(len(word))
            self._add(kinds[new], [raw[starts[i]:ends[i]].tobytes() for i in seen[new]])
            at = np.searchsorted(self.known, kinds)
        at = at[word]
        n, first = np.insert(self.sizes[at], offsets[1:], 1), np.insert(self.first[at], offsets[1:], 0)
        until = np.cumsum(n)
        ids = self.flat[np.arange(n.sum()) + np.repeat(first - until + n, n)]
        return ids, np.concatenate([[0], until[offsets[1:] + np.arange(len(texts))]])


def places(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, place in it) of all windows."""
    per_text = -(-np.diff(offsets) // HALF)
    text = np.repeat(np.arange(len(per_text)), per_text)
    return text, np.arange(len(text)) - (np.cumsum(per_text) - per_text)[text]


def windows(slots: np.ndarray, offsets: np.ndarray, start: int, text: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """(context slots, scored slots, which are real) of the windows at these places; before a text lies slot ``start``."""
    first = offsets[text] + place * HALF
    at = first[:, None] + np.arange(-HALF - 1, HALF - 1)
    context = slots.take(at, mode="clip")
    early = np.flatnonzero(place < 2)
    context[early] = np.where(at[early] >= offsets[text[early]][:, None], context[early], start)
    at = first[:, None] + np.arange(HALF)
    return context, slots.take(at, mode="clip"), at < offsets[text + 1][:, None]


@dataclass
class Attention:
    """Weights: slot embeddings, projections, distance bias and the choice between kinds of text."""

    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, typical: np.ndarray, share: np.ndarray) -> Attention:
        """Begin with even attention that sums up how typical each slot is: log odds [slot, kind] and log shares."""
        rng, (slots, kinds) = np.random.default_rng(7), typical.shape
        normal = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        embed, out = normal(slots, WIDTH), normal(WIDTH, kinds)
        embed[:, :kinds] = typical
        out[:kinds] = np.eye(kinds) * HALF
        return cls({"embed": embed, "query": normal(WIDTH, WIDTH), "key": normal(WIDTH, WIDTH),
                    "value": np.eye(WIDTH, dtype=np.float32), "near": np.zeros(2 * HALF, np.float32),
                    "out": out, "bias": share.astype(np.float32)})

    def mask(self) -> np.ndarray:
        """Bias by distance for each scored position; later positions are shut out."""
        back = np.arange(HALF, 2 * HALF)[:, None] - np.arange(2 * HALF)[None, :]
        return np.where(back >= 0, self.weights["near"][np.maximum(back, 0)], np.float32(-1e9))

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w = self.weights
        return w["embed"] @ w["query"] / np.float32(WIDTH ** 0.5), w["embed"] @ w["key"], self.values()

    def values(self) -> np.ndarray:
        """What each slot says for each kind of text, and a one that adds up the attention."""
        said = self.weights["embed"] @ (self.weights["value"] @ self.weights["out"])
        return np.concatenate([said, np.ones((len(said), 1), np.float32)], axis=1)

    def choose(self, q: np.ndarray, k: np.ndarray, v: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """(weight of each kind of text, attention before it is divided by its sum, what it gathers, the sum) at every scored position."""
        a = q @ k.transpose(0, 2, 1)
        a += mask
        np.exp(np.minimum(a, 30, out=a), out=a)
        c = a @ v
        total = c[:, :, -1:] + np.float32(1e-9)
        c = c[:, :, :-1] / total
        z = c + self.weights["bias"]
        z -= reduce(np.maximum, z.transpose(2, 0, 1))[:, :, None]
        np.exp(z, out=z)
        z /= (z @ np.ones(z.shape[2], np.float32))[:, :, None]
        return z, a, c, total

    def mixed(self, context: np.ndarray, given: np.ndarray, tables: tuple, mask: np.ndarray) -> np.ndarray:
        """Probability of every scored slot; ``tables`` as from ``tables``."""
        query, key, value = tables
        z = self.choose(query.take(context[:, HALF:], axis=0), key.take(context, axis=0), value.take(context, axis=0), mask)[0]
        z *= given
        return z @ np.ones(z.shape[2], np.float32)

    def learn(self, context: np.ndarray, given: np.ndarray, real: np.ndarray, memory: dict, rate: float = 0.01) -> None:
        """One Adam step; ``given`` has each kind's probability of the scored slots.

        Slopes are summed by slot before they go through the projections, which all positions of a slot share.
        """
        w, slots = self.weights, len(self.weights["embed"])
        query, key, value = self.tables()
        scored = context[:, HALF:]
        q, k, v = query.take(scored, axis=0), key.take(context, axis=0), value.take(context, axis=0)
        g, a, c, total = self.choose(q, k, v, self.mask())
        after = g * given
        after /= (after @ np.ones(after.shape[2], np.float32))[:, :, None] + np.float32(1e-30)
        dz = (g - after) * (real / np.float32(max(1, real.sum())))[:, :, None]
        part = np.concatenate([dz, -(dz * c) @ np.ones((c.shape[2], 1), np.float32)], axis=2) / total
        ds = part @ v.transpose(0, 2, 1)
        ds *= a

        def by_slot(at, slope):
            columns = slope.transpose(1, 0, 2).astype(np.float64, order="C").reshape(slope.shape[1], -1)
            return np.stack([np.bincount(at, weights=column, minlength=slots) for column in columns], axis=1)

        every = context.ravel()
        dq = by_slot(scored.ravel(), k.transpose(0, 2, 1) @ ds.transpose(0, 2, 1)) / WIDTH ** 0.5
        dk = by_slot(every, q.transpose(0, 2, 1) @ ds)
        dv = by_slot(every, part[:, :, :-1].transpose(0, 2, 1) @ a)
        back = np.arange(HALF, 2 * HALF)[:, None] - np.arange(2 * HALF)[None, :]
        near = np.bincount(np.maximum(back, 0).ravel(), weights=np.where(back >= 0, ds.sum(0), 0).ravel(),
                           minlength=2 * HALF)
        e = w["embed"].T
        slopes = {"embed": dq @ w["query"].T + dk @ w["key"].T + dv @ (w["value"] @ w["out"]).T, "query": e @ dq, "key": e @ dk,
                  "value": e @ dv @ w["out"].T, "near": near, "out": w["value"].T @ (e @ dv), "bias": dz.sum((0, 1))}
        t = memory["t"] = memory.get("t", 0) + 1
        for name, slope in slopes.items():
            m, s = memory.get(name, (0.0, 0.0))
            m, s = 0.9 * m + 0.1 * slope, 0.99 * s + 0.01 * slope ** 2
            memory[name] = m, s
            w[name] = (w[name] - rate * (m / (1 - 0.9 ** t)) / (np.sqrt(s / (1 - 0.99 ** t)) + 1e-8)).astype(np.float32)


@dataclass
class LanguageModel:
    """``slot_of``: slot of each subword id; ``rare``: log10 probability of an id within the shared slot, else 0;
    ``follow``: for each slot pair, the log probability of the second after the first in each kind of text."""

    slot_of: np.ndarray
    rare: np.ndarray
    follow: np.ndarray

    @property
    def start(self) -> int:
        return int(self.slot_of[-1])

    def given(self, context: np.ndarray, scored: np.ndarray) -> np.ndarray:
        before = np.concatenate([context[:, HALF:HALF + 1], scored[:, :-1]], axis=1)
        return np.exp(self.follow.take(before * self.slots + scored, axis=0).astype(np.float32))

    @property
    def slots(self) -> int:
        return int(self.slot_of.max()) + 1

    def score(self, texts: list[bytes | None], subwords: Subwords, attention: Attention) -> np.ndarray:
        """log10 probability of each whole text with its end."""
        out, tables, mask = np.zeros(len(texts)), attention.tables(), attention.mask()
        for a, b in blocks(texts):
            ids, offsets = subwords(texts[a:b])
            text, place = places(offsets)
            context, scored, real = windows(self.slot_of[ids], offsets, self.start, text, place)
            logs = np.zeros(len(context))
            for low in range(0, len(context), 512):
                part = slice(low, low + 512)
                p = attention.mixed(context[part], self.given(context[part], scored[part]), tables, mask)
                logs[part] = np.where(real[part], np.log10(p), 0).sum(1, dtype=np.float64)
            rare = self.rare[ids].astype(np.float64)
            out[a:b] = np.bincount(text, weights=logs, minlength=b - a) + np.add.reduceat(rare, offsets[:-1])
        return out
