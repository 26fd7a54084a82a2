"""Credentials in texts: known forms, and strings too random to be words.

Known forms are assignments to a secret's name, access key ids and long
hexadecimal strings.  Any other long token with digits is put to a battery
of randomness tests for its inferred encoding: chi-squared uniformity of
its characters and of its character kinds, a runs test and a serial
correlation test.  Ordinary identifiers fail one of them, and a token is no
secret when words between separators make up most of it.  The tests'
smallest p-values go through a Benjamini-Hochberg procedure over all tokens
of a length class, which bounds the share of random strings turned away by
chance; what is not turned away is reported as kind ``random``.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import read_table, ship_package
from .tables import stored

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
DIGIT = re.compile(r"[0-9]")
WORD = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{3,}")
FALSE_DISCOVERIES = 0.01
SPAN = "array<struct<at:int,kind:int,end:int>>"
FOUND = pa.struct([("known", pa.list_(pa.struct([("at", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))),
                   ("tested", pa.list_(pa.struct([("at", pa.int32()), ("end", pa.int32()), ("length", pa.int32()),
                                                  ("level", pa.int32())])))])


def _tail(z: float) -> float:
    """Probability of a standard normal value above z."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(token: str) -> float:
    """Smallest p-value of the battery times the number of tests, at most 1: low means not random."""
    if 2 * sum(len(part) for part in re.split("[+/_=-]", token) if WORD.fullmatch(part)) > len(token):
        return 0.0
    groups = [("0123456789", 10), ("abcdefghijklmnopqrstuvwxyz", 26), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 26), ("+/_-", 2)]
    body = token.rstrip("=")
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", body):
        groups = [("0123456789", 10), ("abcdef" if body.lower() == body else "ABCDEF", 6)]
    used = [(g, size) for g, size in groups if any(c in g for c in body)]
    order = {c: i for i, c in enumerate("".join(g for g, _ in used))}
    x = np.array([order[c] for c in body if c in order], dtype=float)
    n, size = len(x), sum(s for _, s in used)
    if n < 8 or len(set(x)) < 2:
        return 0.0
    counts = np.bincount(x.astype(int))
    uniform = (counts.astype(float) ** 2).sum() * size / n - n
    tests = [_tail((uniform - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n))]
    if len(used) > 1:
        expected = [n * s / size for _, s in used]
        share = sum((sum(c in g for c in body) - e) ** 2 / e for (g, _), e in zip(used, expected))
        free = len(used) - 1
        tests.append(_tail(((share / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))))
    high = x > np.median(x)
    above = int(high.sum())
    if 0 < above < n:
        mean = 1 + 2 * above * (n - above) / n
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        tests.append(2 * _tail(abs(1 + int((high[1:] != high[:-1]).sum()) - mean) / spread))
    centred = x - x.mean()
    tests.append(2 * _tail(abs((centred[1:] * centred[:-1]).sum() / (centred ** 2).sum() * math.sqrt(n))))
    return min(1.0, min(tests) * len(tests))


def find(text: str | None) -> dict:
    """Known spans of a text and the tested tokens outside them; positions count code points."""
    text = text or ""
    known, tested, low = [], [], text.lower()
    if any(name in low for name in NAMES):
        known += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        known += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    tokens = list(TOKEN.finditer(text))
    known += [(m.start(), 2, m.end()) for t in tokens for m in HEX.finditer(text, t.start(), t.end())]
    for t in tokens:
        a, b = t.span()
        if DIGIT.search(t[0]) and re.search("[A-Za-z]", t[0]) and not any(x < b and a < y for x, _, y in known):
            level = min(60, int(-4 * math.log10(max(randomness(t[0]), 1e-15))))
            tested.append({"at": a, "end": b, "length": min(7, int(math.log2((b - a) / 10))), "level": level})
    return {"known": [{"at": a, "kind": k, "end": b} for a, k, b in sorted(known)], "tested": tested}


def rejected_levels(counts: list[tuple[int, int, int]], share: float) -> dict[int, int]:
    """Lowest level (-4 log10 p) turned away in each length class, from (class, level, tokens) counts."""
    by_class = defaultdict(dict)
    for length, level, n in counts:
        by_class[length][level] = n
    out = {}
    for length, levels in by_class.items():
        total, seen = sum(levels.values()), 0
        for level in sorted(levels, reverse=True):
            seen += levels[level]
            if 10 ** (-level / 4) * total <= share * seen:
                out[length] = level
    return out


def secret_spans(docs: DataFrame, text: str = "text", out: str = "secrets", keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or the columns ``keep``) with an array of (at, kind, end), by position, then kind.

    ``kind`` numbers the entries of KINDS.  A null text is empty.  The scan is
    written once to the shared folder, since the thresholds for random tokens
    need the tests of the whole table.
    """
    ship_package(docs.sparkSession)
    scan = F.arrow_udf(lambda texts: pa.array([find(t) for t in texts.to_pylist()], FOUND),
                       f"known {SPAN}, tested array<struct<at:int,end:int,length:int,level:int>>")
    found = stored(docs.withColumn("__found", scan(F.col(text))).select(*(docs.columns if keep is None else keep),
                                                                        "__found"), "secret-scan")
    counts = found.select(F.explode("__found.tested").alias("t")).groupBy("t.length", "t.level").count()
    limits = rejected_levels([tuple(r) for r in counts.collect()], FALSE_DISCOVERIES)
    keep = F.filter("__found.tested", lambda x: x["level"] < F.coalesce(
        *[F.when(x["length"] == k, F.lit(v)) for k, v in limits.items()], F.lit(99)))
    added = F.transform(keep, lambda x: F.struct(x["at"], F.lit(3).alias("kind"), x["end"]))
    return found.withColumn(out, F.array_sort(F.concat("__found.known", added.cast(SPAN)))).drop("__found")


def masked(text: str, spans: str, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one mark."""
    def cover(body: str, found: list[dict]) -> str:
        out, end = [], 0
        for span in found:
            if span["at"] >= end:
                out += [body[end:span["at"]], mark]
            end = max(end, span["end"])
        return "".join([*out, body[end:]])

    return F.arrow_udf(lambda texts, found: pa.array([cover(t or "", f or []) for t, f in zip(
        texts.to_pylist(), found.to_pylist())], pa.string()), "string")(F.col(text), F.col(spans))


def document_secrets(spark, base: str) -> DataFrame:
    """Numbers and places of the credentials in every document."""
    found = secret_spans(read_table(spark, base, "documents"), keep=["doc_id"])
    names = F.array(*[F.lit(k) for k in KINDS])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["at"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(written(F.filter("secrets", lambda s: s["kind"] < 3)).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))
