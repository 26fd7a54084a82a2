"""Word and window fingerprints of many texts at once, with NumPy.

A word is a maximal run of bytes other than space and the control
characters 9 to 13.  Fingerprints are Rabin-Karp polynomial hashes modulo
2**64 with a final bit mix: prefix sums over the bytes of a block give the
hash of every word, prefix sums over the word hashes that of every run of
words, so the cost does not depend on the length of a run.  Two different
runs share a fingerprint with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Bytes hashed at once: every temporary array takes eight times as much.
BLOCK_BYTES = 1 << 18
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1B54A32D192ED03
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below n (kept for the next block)."""
    held = _POWERS.get(base)
    if held is None or len(held[0]) < n:
        size = max(n, BLOCK_BYTES + (BLOCK_BYTES >> 2))
        held = tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, dtype=np.uint64)]))
                     for b in (base, pow(base, -1, 1 << 64)))
        _POWERS[base] = held
    return held


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def blocks(texts: Sequence[bytes | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``limit`` bytes (a longer text stands alone)."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        n = len(text or b"")
        if size and size + n > limit:
            yield first, i
            first, size = i, 0
        size += n + 1
    if first < len(texts):
        yield first, len(texts)


def word_spans(texts: Sequence[bytes | None], lower: bool) -> tuple[np.ndarray, ...]:
    """(hashes, offsets, raw, starts, ends): as ``word_hashes``, and the bytes with the place of every word in them."""
    raw = np.frombuffer(b" ".join([t or b"" for t in texts]) + b" ", dtype=np.uint8)
    first_byte = np.cumsum([0] + [len(t or b"") + 1 for t in texts])
    if lower:
        raw = _LOWER[raw]
    space = _IS_SPACE[raw]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(raw) and not space[0]:
        edge = np.concatenate([[0], edge])
    starts, ends = edge[0::2], edge[1::2]
    power, inverse = _powers(_BYTE_BASE, len(raw) + 1)
    total = np.concatenate([[np.uint64(0)], np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[:len(raw)])])
    h = mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return h, np.searchsorted(starts, first_byte), raw, starts, ends


def word_hashes(texts: Sequence[bytes | None], lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, position of each text's first word with the total at the end)."""
    return word_spans(texts, lower)[:2]


class Runs:
    """Hashes of runs of words inside one block."""

    def __init__(self, hashes: np.ndarray):
        power, self.inverse = _powers(_WORD_BASE, len(hashes) + 1)
        self.total = np.concatenate([[np.uint64(0)], np.cumsum(hashes * power[:len(hashes)])])

    def of(self, starts: np.ndarray, lengths) -> np.ndarray:
        """Fingerprint of the ``lengths`` words from each start."""
        part = (self.total[starts + lengths] - self.total[starts]) * self.inverse[starts]
        return mix(part + np.asarray(lengths).astype(np.uint64))


def run_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, text index) of every run of ``width`` words that stays inside one text."""
    per_text = np.maximum(np.diff(offsets) - width + 1, 0)
    owner = np.repeat(np.arange(len(per_text)), per_text)
    before = np.cumsum(per_text) - per_text
    return np.arange(len(owner)) - before[owner] + offsets[owner], owner
