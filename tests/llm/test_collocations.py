import re
from collections import Counter

import pytest

from opsight.llm import collocations
from opsight.llm.collocations import phrase_collocations


def direct(rows, least, cover, top):
    """The same result by counting every phrase in one process."""
    out, by_lang = [], {}
    for text, lang in rows:
        by_lang.setdefault("und" if lang is None else lang, []).append(text or "")
    for lang, texts in by_lang.items():
        f, n = Counter(), 0
        for text in texts:
            text = re.sub("[A-Z]", lambda m: m.group().lower(), text)
            for piece in re.split(r"[.,;:!?\n-\r]", text):
                w = re.findall(r"[^ \t]+", piece)
                n += len(w)
                f.update(tuple(w[i:i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in chosen.items():
            if len(p) == 2 and any(100 * b >= cover * a for q, b in chosen.items() if len(q) == 3 and p in (q[:2], q[1:])):
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows(odd, spark):
    given = [(r.text, r.lang) for r in spark.read.parquet(f"{odd}/documents.parquet").select("text", "lang").collect()]
    # Made-up texts: nulls, repeated words, punctuation, one long text and a very common pair.
    return given + [(None, "en"), ("", None), ("a a a a. A a\ta", "x"), ("New York, new york; NEW YORK\x0bnew york city " * 9, None),
                    ("of the " * 30000, "en"), ("é ü ß é ü ß " * 12, "x"), (" \n.,", "y")]


@pytest.mark.parametrize("buckets,least,cover,top", [(256, 10, 50, 2000), (4, 3, 80, 40)])
def test_phrases_match_direct_counting(spark, rows, monkeypatch, buckets, least, cover, top):
    monkeypatch.setattr(collocations, "MIN_BUCKETS", buckets)
    docs = spark.createDataFrame([(t, g, 1, "x") for t, g in rows], "text string, lang string, n int, phrase string").repartition(5)
    got = sorted(tuple(r) for r in phrase_collocations(docs, least=least, cover=cover, top=top).collect())
    assert got == direct(rows, least, cover, top)
    assert len({r[0] for r in got}) > 4


def test_no_documents_no_phrases(spark):
    assert phrase_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
